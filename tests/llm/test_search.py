"""Test BM25 search against brute-force scoring of all documents."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from skygap.llm.queries import read_table, similar_documents
from skygap.llm.search import build_index, ranking, search
from skygap.llm.search.wand import Bm25, Shard
from skygap.llm.support.texts import small_batches
from skygap.session import overridden
from tests.builders import frame, values
from tests.llm.corpus import documents, with_conflicting_columns, make_word

QUERY_SCHEMA = "query_id long, text string"


def generate_zipf_text(rng, num_words):
    return " ".join(make_word(int(2000 ** rng.random())) for _ in range(num_words))


def brute_force_ranking(docs, queries, k):
    term_freqs = [
        Counter(re.findall(r"[^\W_]+", (text or "").lower())) for _, text in docs
    ]
    doc_lengths = [tf.total() for tf in term_freqs]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for query_id, text in queries:
        terms, hits = set(re.findall(r"[^\W_]+", (text or "").lower())), []
        for (doc_id, _), tf, doc_length in zip(docs, term_freqs, doc_lengths):
            length_norm = 1.2 * (
                0.25 + 0.75 * doc_length * len(docs) / sum(doc_lengths)
            )
            if score := math.fsum(
                idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                for term in terms & tf.keys()
            ):
                hits.append((-score, doc_id is None, doc_id))
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(sorted(hits)[:k], 1)
        )


@pytest.mark.parametrize(
    ("shard_documents", "merge_width", "k"), [(1000, 1024, 10), (61, 3, 3)]
)
def test_results_match_brute_force_ranking(
    spark, tmp_path, shard_documents, merge_width, k
):
    rng = Random(1)
    docs = [
        (doc_id, generate_zipf_text(rng, rng.choice([1, 10, 60, 300])))
        for doc_id in range(600)
    ]
    docs += [(doc_id, "Tied, copy!") for doc_id in range(700, 740)]
    docs += [
        (None, "tied copy"),
        (None, "nameless"),
        (800, None),
        (801, ""),
        (802, "twice"),
        (802, "twice"),
    ]
    docs += [(803, "filler " * 200_000 + "needle")]
    rng.shuffle(docs)
    queries = [(doc_id, text) for doc_id, text in docs if doc_id and doc_id % 20 == 0]
    queries += [
        (1, make_word(1)),
        (2, "unheard-of"),
        (3, "NEEDLE twice nameless"),
        (3, "needle"),
        (None, "twice"),
        (4, ""),
    ]

    docs_df = with_conflicting_columns(documents(spark, docs), "terms")
    index = build_index(docs_df, str(tmp_path / "index"), shard_documents)
    result_df = search(
        index,
        with_conflicting_columns(frame(spark, QUERY_SCHEMA, queries), "number"),
        k,
        merge_width=merge_width,
    )
    expected = list(brute_force_ranking(docs, queries, k))
    assert result_df.count() == len(expected)
    assert {row[:3]: row[3] for row in values(result_df)} == pytest.approx(
        {row[:3]: row[3] for row in expected}
    )


def test_similar_documents_ranks_corpus_for_every_twentieth_document(spark, small_dir):
    docs = values(read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = brute_force_ranking(docs, [doc for doc in docs if doc[0] % 20 == 0], 10)
    actual = values(similar_documents(spark, small_dir))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in expected}
    )


def test_pruning_skips_most_documents_without_changing_top_k():
    rng = np.random.default_rng(2)
    term_freqs = rng.poisson(
        np.outer(6 / np.arange(1, 1501), np.linspace(0.5, 2, 4000))
    )
    term_ids, doc_indices = np.nonzero(term_freqs)
    doc_lengths = term_freqs.sum(axis=0)
    doc_freqs = np.bincount(term_ids)
    bm25 = Bm25(4000, doc_lengths.mean(), 1.2, 0.75)
    idf = bm25.idf(doc_freqs)
    shard = Shard(
        bm25,
        doc_lengths,
        np.arange(4000),
        idf,
        doc_freqs,
        doc_indices,
        term_freqs[term_ids, doc_indices],
    )

    queries = [np.flatnonzero(term_freqs[:, doc]) for doc in range(0, 4000, 40)]
    weights = idf[:, None] * term_freqs * 2.2 / (term_freqs + bm25.damping(doc_lengths))
    for query, (top_indices, _) in zip(queries, shard.top(queries, 10)):
        assert (
            top_indices.tolist()
            == np.argsort(-weights[query].sum(axis=0), kind="stable")[:10].tolist()
        )
    assert shard.evaluated < 0.4 * 4000 * len(queries)


def test_later_shards_return_only_top_k_candidates(spark, tmp_path, monkeypatch):
    rng = Random(3)
    num_shards = 4 * spark.sparkContext.defaultParallelism
    original_merge = ranking._merged
    hit_counts = []
    docs = [
        (doc_id, generate_zipf_text(rng, 40) if doc_id % 10 else "tied copy")
        for doc_id in range(10 * num_shards, 0, -1)
    ]
    queries = [*docs[1::10], (0, "tied")]

    def merge_spy(hits_df, *args):
        hit_counts.append(hits_df.selectExpr("sum(size(doc_ids))").first()[0])
        return original_merge(hits_df, *args)

    monkeypatch.setattr(ranking, "_merged", merge_spy)
    index = build_index(documents(spark, docs).coalesce(1), str(tmp_path / "index"), 10)
    actual = values(search(index, frame(spark, QUERY_SCHEMA, queries), k=3))
    expected = brute_force_ranking(docs, queries, 3)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in expected}
    )
    assert hit_counts[-1] < 0.5 * 3 * num_shards * len(queries)


def test_indexing_limits_text_batch_and_shard_row_sizes(spark, tmp_path, monkeypatch):
    def enforce_batch_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 2**21:
                raise MemoryError(f"{batch.nbytes} bytes of text at once")
            yield from small_batches([batch])

    monkeypatch.setattr(
        "skygap.llm.search.index.small_batches", enforce_batch_size_limit
    )
    docs_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(sequence(id, id + 499)) AS text"
    )
    shards_df = build_index(docs_df, str(tmp_path / "index")).shards()
    row_sizes = values(shards_df, "length(holders) + length(counts)")
    assert (
        len(shards_df.inputFiles()) == 1
        and sum(row_sizes) == 6 * 2000 * 500
        and max(row_sizes) < 2**17
    )


@pytest.mark.parametrize("task_bytes", ["4k", "100g"])
def test_shards_are_not_split_across_input_partitions(spark, tmp_path, task_bytes):
    rng = Random(4)
    docs = [(doc_id, generate_zipf_text(rng, 60)) for doc_id in range(300)]
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.minPartitionNum": "1",
    }
    with overridden(spark, partition_conf | {"parquet.block.size": "1024"}):
        index = build_index(
            documents(spark, docs).coalesce(1), str(tmp_path / "index"), 110
        )
        actual = values(search(index, frame(spark, QUERY_SCHEMA, docs[::20])))
    expected = brute_force_ranking(docs, docs[::20], 10)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in expected}
    )


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, tmp_path, docs, queries):
    index = build_index(documents(spark, docs), str(tmp_path / "index"))
    assert search(index, frame(spark, QUERY_SCHEMA, queries)).count() == 0
