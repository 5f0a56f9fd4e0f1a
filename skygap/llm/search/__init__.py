"""Exact BM25 top-k search: a sharded inverted index, block-max WAND in each shard, and an exact merge."""

from skygap.llm.search.index import SearchIndex, build_index
from skygap.llm.search.ranking import search

__all__ = ["SearchIndex", "build_index", "search"]
