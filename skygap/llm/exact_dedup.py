"""Exact deduplication with two-pass Bloom filtering, using only DataFrame functions.

The first pass finds candidate duplicate hashes. The second shuffles only the candidate rows and compares
their full SHA-256; all other rows skip the shuffle. Normalizing and hashing a text costs several times as much
as reading it, so the first pass materializes its hashes for the second.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as an empty string.
The row with the longest original text is kept, with ties broken by the smallest ``doc_id`` (nulls last).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    min_by,
    regexp_replace,
    sha2,
    struct,
)

from skygap.llm.support.bloom import MAX_FILTER_BYTES, BloomFilter
from skygap.llm.support.frames import document_join_key, pack_row, text_or_empty
from skygap.llm.support.groups import select_one_per_key
from skygap.storage.folders import Scratch, materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Map each row to the row that is kept from its duplicate group.

    Identical rows are counted separately, and only one of them is kept. Other columns are ignored,
    texts are hashed without truncation, and empty input produces empty output.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hash of the text without whitespace.
    """
    hashed_df = materialize(
        docs.select("doc_id", _fingerprint(), _dedup_sort_key()), "fingerprints"
    )
    resolved_df = select_one_per_key(
        hashed_df, "text_sha256", "preference", max_filter_bytes
    )
    return resolved_df.selectExpr(
        "doc_id", "winner.doc_id AS keep_id", "group_size", "won AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    with Scratch(docs.sparkSession, "exact-copies") as scratch:
        hashed_df = scratch.table(
            docs.select(document_join_key(), _fingerprint()), "fingerprints"
        )
        repeated_df, _ = BloomFilter.of_repeated(
            hashed_df, "text_sha256", max_filter_bytes
        ).split(hashed_df, "text_sha256")
        candidate_filter = BloomFilter.of(repeated_df, "identity", max_filter_bytes)
    candidates_df, unique_df = candidate_filter.split(
        docs.select(pack_row(docs), document_join_key()), "identity"
    )
    keyed_df = candidates_df.select("row", "row.doc_id", "row.text").select(
        "row", _fingerprint(), _dedup_sort_key()
    )
    # With partial aggregation, each task shuffles only its best row per group, so large groups do not cause skew.
    deduplicated_df = keyed_df.groupBy("text_sha256").agg(
        min_by("row", "preference").alias("row")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _fingerprint() -> Column:
    return sha2(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", ""), 256).alias(
        "text_sha256"
    )


def _dedup_sort_key() -> Column:
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
    ).alias("preference")
