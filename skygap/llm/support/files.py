"""Access the cluster's shared storage from within a Spark task."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs, parquet


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path (``file:``, ``hdfs:``, ``s3a:``, ``gs:``) to an Arrow filesystem and a path within it."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def iter_parquet_batches(directory: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream a Parquet table written by Spark, keeping roughly one batch in memory at a time."""
    filesystem, path = resolve_filesystem(directory)
    for file_path in sorted(
        file.path
        for file in filesystem.get_file_info(fs.FileSelector(path))
        if file.extension == "parquet"
    ):
        with filesystem.open_input_file(file_path) as stream:
            yield from parquet.ParquetFile(stream, buffer_size=2**20).iter_batches(
                batch_size, use_threads=False
            )
