"""Test exact deduplication and its Bloom filter."""

import re
from hashlib import sha256

import pytest

from skygap.llm import queries
from skygap.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from skygap.llm.support.bloom import MAX_FILTER_BYTES, BloomFilter
from skygap.llm.support.groups import select_one_per_key
from skygap.session import overridden
from tests.builders import values
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, executed_plan, with_conflicting_columns

LONG_TEXT = "word " * 400_000
ROWS = [
    (1, "a b"),
    (2, "a \t\r\n\v\fb"),
    (3, "a\N{NO-BREAK SPACE}b"),
    (4, None),
    (5, ""),
    (7, "tie "),
    (6, " tie"),
    (None, "t ie"),
    (8, "twice"),
    (8, "twice"),
    (9, LONG_TEXT + "x"),
    (10, LONG_TEXT + "y"),
]


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 1])
def test_maps_rows_to_canonical_document_regardless_of_filter_size(spark, filter_bytes):
    unique_rows = [(doc_id, f"unique {doc_id}") for doc_id in range(100, 6000)]
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS + unique_rows), "kept"),
        filter_bytes,
    )
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]
    expected += [
        (7, 6, 3, False),
        (6, 6, 3, True),
        (None, 6, 3, False),
        (8, 8, 2, True),
        (8, 8, 2, False),
    ]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (9, 10, *range(100, 6000))]
    rows = values(result_df)
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row[4] for row in rows if row[1] == 2} == {sha256(b"ab").hexdigest()}


def test_dedup_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "text_sha256", "preference"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(values(deduped_df)) == sorted(
        {row for row in values(docs_df) if row[0] in (2, 3, 4, 6, 8, 9, 10)}
    )
    assert not re.search("Python|Pandas|InArrow", executed_plan(deduped_df))


def test_saturated_bloom_filter_preserves_unique_texts(spark):
    rows = [(doc_id, f"text {doc_id % 4000}") for doc_id in range(6000)]
    assert (
        sorted(
            values(drop_exact_duplicates(documents(spark, rows), max_filter_bytes=1))
        )
        == rows[:4000]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_exact_duplicates_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, small_dir),
        queries.EXACT_DUPLICATES_SQL,
        small_dir,
    )


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(30_000).selectExpr("if(id < 2000, id DIV 2, id) AS key")
    candidates_df, unique_df = BloomFilter.of_repeated(df, "key").split(df, "key")
    keys = values(candidates_df, "key")
    assert sum(key < 1000 for key in keys) == 2000 and len(keys) < 2300
    assert unique_df.count() == 30_000 - len(keys)
    assert "hashpartitioning" not in executed_plan(unique_df)


def test_small_bloom_filter_is_not_saturated_by_unique_keys_and_has_no_false_negatives(
    spark,
):
    df = spark.range(30_000).selectExpr(
        "if(id < 100, id DIV 2, id) AS few", "id DIV 2 AS all"
    )
    keys = values(
        BloomFilter.of_repeated(df, "few", max_bytes=1000).split(df, "few")[0], "few"
    )
    assert sum(key < 50 for key in keys) == 100 and len(keys) < 200
    assert (
        BloomFilter.of_repeated(df, "all", max_bytes=1000).split(df, "all")[1].isEmpty()
    )


def test_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS rank")
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_ids = values(
            select_one_per_key(df, "key", "rank").where("group_size = 10000"),
            "spark_partition_id()",
        )
    assert (
        len(partition_ids) == 10_000
        and max(map(partition_ids.count, set(partition_ids))) < 2000
    )
