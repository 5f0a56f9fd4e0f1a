"""Run a table of queries against every shard of an index and merge the per-shard results.

There can be as many queries as documents, so they are neither broadcast nor replicated through a shuffle.
They are written once to shared storage, and each shard reads them in batches.

A sample of shards is searched first. A query's k-th best score in the sample is a lower bound for its final
results, so the remaining shards start with a high threshold and return only the few documents that reach it.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from skygap.llm.search.index import (
    SMALL_BATCH_SETTINGS,
    SINGLE_ROW_BATCH_SETTINGS,
    ROWS_PER_SHARD,
    SearchIndex,
    build_bags_of_words,
    assemble_shards,
)
from skygap.llm.search.wand import Bm25, Shard
from skygap.llm.support.arrays import list_array, lengths_to_offsets
from skygap.llm.support.files import iter_parquet_batches
from skygap.llm.support.frames import Kernel, text_or_empty, with_kernel_columns
from skygap.llm.support.texts import WordSplitter
from skygap.session import overridden
from skygap.storage.folders import Scratch, materialize

_QUERY_BATCH_SIZE = 256
_TERM_BATCH_SIZE = 2**18
MERGE_WIDTH = 1024
# Roughly one in this many shards is sampled for the first pass.
_SHARD_SAMPLE_INTERVAL = 8
# Searching a shard takes far longer than reading it, so each task gets at most one.
_TASK_PER_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "1g"}


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    merge_width: int = MERGE_WIDTH,
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each query row (``query_id``, ``text``).

    A query is the set of distinct terms in its full text. Documents must contain at least one of them to match, so a
    null or empty query returns no rows. Ties are broken by ``doc_id``, nulls last. Query rows are evaluated
    independently, even if their IDs are null or duplicated. Scores use corpus-wide statistics and do not depend on
    how the index is sharded.

    Args:
        merge_width: Maximum number of shards whose results for a query are merged in one step; at least 2.

    Returns:
        ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1 or merge_width < 2:
        raise ValueError("needs k >= 1, k1 >= 0, b from 0 to 1 and merge_width >= 2")
    num_words = F.sum(
        aggregate("lengths", lit(0).cast("long"), lambda acc, length: acc + length)
    )
    num_rows, num_docs, num_words = (
        index.shards().agg(count("*"), F.sum(size("lengths")), num_words).first()
    )
    scorer = Bm25(num_docs or 0, num_words / num_docs if num_words else 1.0, k1, b)

    with Scratch(index.spark, "search") as scratch:
        parsed = with_kernel_columns(
            queries.select("query_id", "text"),
            text_or_empty(),
            "terms array<long>",
            _make_term_set_kernel,
        )
        with overridden(index.spark, SMALL_BATCH_SETTINGS):
            staged_queries = scratch.table(
                parsed.drop("text").withColumn("number", monotonically_increasing_id()),
                "queries",
            )
        query_terms = staged_queries.select(explode("terms").alias("term")).distinct()
        scratch.table(index.terms().join(query_terms, "term"), "terms")
        scratch_dir = scratch.folder.qualified()

        def search_shards(shard_filter: Column, query_table: str) -> DataFrame:
            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for shard_data in assemble_shards(batches):
                    yield from _search_shard(
                        shard_data, scorer, scratch_dir, query_table, k
                    )

            schema = "number long, doc_ids array<long>, scores array<double>"
            with overridden(
                index.spark, _TASK_PER_FILE_SETTINGS | SINGLE_ROW_BATCH_SETTINGS
            ):
                return scratch.table(
                    index.shards()
                    .where(shard_filter)
                    .mapInArrow(search_partition, schema),
                    f"{query_table}-found",
                )

        sampled_files, remaining_files = _split_shard_files(index)
        is_sampled = col("_metadata.file_name").isin(sampled_files)
        shard_hits = search_shards(is_sampled, "queries")
        if remaining_files:
            kth_hits = _merged(
                shard_hits, len(sampled_files), k, merge_width
            ).selectExpr("number", f"get(hits, {k - 1}) AS last")
            bounded_queries = staged_queries.join(kth_hits, "number", "left")
            scratch.table(
                bounded_queries.selectExpr(
                    "number", "terms", "coalesce(-last.cost, 0D) AS floor"
                ),
                "floored",
            )
            shard_hits = shard_hits.union(search_shards(~is_sampled, "floored"))
        hits = _merged(shard_hits, num_rows // ROWS_PER_SHARD, k, merge_width).join(
            staged_queries.drop("terms"), "number"
        )
        ranked = hits.select("query_id", posexplode("hits").alias("place", "hit"))
        return materialize(
            ranked.selectExpr(
                "query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score"
            ),
            "hits",
        )


def _split_shard_files(index: SearchIndex) -> tuple[list[str], list[str]]:
    """Split the shard files into an evenly spaced first-pass sample, with the same number per core, and the rest."""
    file_names = sorted(path.rpartition("/")[2] for path in index.shards().inputFiles())
    num_cores = index.spark.sparkContext.defaultParallelism
    sample_size = min(
        len(file_names),
        num_cores * max(1, len(file_names) // (_SHARD_SAMPLE_INTERVAL * num_cores)),
    )
    sampled_files = [
        file_names[i * len(file_names) // sample_size] for i in range(sample_size)
    ]
    return sampled_files, sorted(set(file_names).difference(sampled_files))


def _make_term_set_kernel() -> Kernel:
    splitter = WordSplitter()

    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        term_sets = [terms for terms, _ in build_bags_of_words(splitter, texts)]
        return [
            list_array(
                np.concatenate(term_sets),
                lengths_to_offsets([len(terms) for terms in term_sets]),
            )
        ]

    return extract_terms


def _search_shard(
    shard_data: dict, scorer: Bm25, scratch_dir: str, query_table: str, k: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = shard_data["doc_ids"]
    terms = pd.Index(shard_data["terms"].to_numpy())
    idf = np.zeros(len(terms))
    for batch in iter_parquet_batches(f"{scratch_dir}/terms", _TERM_BATCH_SIZE):
        term_ids = terms.get_indexer(batch["term"].to_numpy())
        idf[term_ids[term_ids >= 0]] = scorer.idf(
            batch["documents"].to_numpy()[term_ids >= 0]
        )
    # Pop the raw postings so they are freed once their weights have been computed.
    shard = Shard(
        scorer,
        lengths=shard_data["lengths"].to_numpy(),
        tie_ranks=pc.rank(doc_ids).to_numpy(),
        idf=idf,
        frequencies=shard_data.pop("frequencies").to_numpy(),
        holders=shard_data.pop("holders"),
        counts=shard_data.pop("counts"),
    )
    for batch in iter_parquet_batches(
        f"{scratch_dir}/{query_table}", _QUERY_BATCH_SIZE
    ):
        term_ids = terms.get_indexer(batch["terms"].flatten().to_numpy())
        query_offsets = lengths_to_offsets(term_ids >= 0)[
            lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
        ].tolist()
        term_ids = term_ids[term_ids >= 0]
        min_scores = (
            batch["floor"].to_numpy() if "floor" in batch.column_names else None
        )
        doc_indices, scores = zip(
            *shard.top(
                [term_ids[start:end] for start, end in pairwise(query_offsets)],
                k,
                min_scores,
            )
        )
        hit_offsets = lengths_to_offsets([len(indices) for indices in doc_indices])
        yield pa.record_batch(
            {
                "number": batch["number"],
                "doc_ids": list_array(
                    doc_ids.take(np.concatenate(doc_indices)), hit_offsets
                ),
                "scores": list_array(np.concatenate(scores), hit_offsets),
            }
        ).filter(np.diff(hit_offsets) > 0)


def _merged(found: DataFrame, shards: int, k: int, width: int) -> DataFrame:
    """Merge the top k ``hits`` per query ``number`` by tree aggregation, so groups do not grow with the corpus."""
    hit_sql = "struct(-score AS cost, isnull(doc_id) AS anonymous, doc_id AS doc_id)"
    hits = found.selectExpr(
        "number", f"zip_with(scores, doc_ids, (score, doc_id) -> {hit_sql}) AS hits"
    )
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while shards > 1:
        shards = -(-shards // width)
        hits = (
            hits.groupBy("number", pmod(xxhash64("hits"), lit(shards)))
            .agg(top_k)
            .select("number", "hits")
        )
    return hits
