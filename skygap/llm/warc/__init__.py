"""Write pages to WARC archives and read archives sequentially with digest verification."""

from skygap.llm.warc.archives import read_warc, write_warc

__all__ = ["read_warc", "write_warc"]
