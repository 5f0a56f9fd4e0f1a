"""Test source mixing by Poisson resampling."""

import math
import re
from collections import Counter

import pytest

from skygap.llm.mixing import mix_sources
from tests.builders import frame, values
from tests.llm.corpus import executed_plan, with_conflicting_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' WHEN id < 21000 THEN 'spam' END AS source"
    return spark.range(22_000).selectExpr("id AS doc_id", "'text' AS text", source_expr)


def test_copy_counts_are_poisson_with_rates_derived_from_weights(docs):
    weights = {"web": 4, "books": 6, None: 1, "absent": 9}
    rows = values(mix_sources(docs, weights), "source", "doc_id", "repetition_rate")
    assert {source: rate for source, _, rate in rows} == pytest.approx(
        {"web": 0.5, "books": 3.0, None: 2.0}
    )
    source_counts = Counter(source for source, _, _ in rows)
    assert source_counts == pytest.approx(
        {"web": 8000, "books": 12_000, None: 2000}, rel=0.06
    )
    copy_histogram = Counter(
        Counter(doc_id for source, doc_id, _ in rows if source == "books").values()
    )
    for count in range(1, 9):
        expected = 4000 * math.exp(-3) * 3**count / math.factorial(count)
        assert abs(copy_histogram[count] - expected) < 4 * math.sqrt(expected)


def test_temperature_flattens_source_distribution(docs):
    rates = dict(
        values(
            mix_sources(docs, temperature=2.0, epochs=2.0)
            .select("source", "repetition_rate")
            .distinct()
        )
    )
    assert rates == pytest.approx({"web": 1.375, "books": 2.75, "spam": 5.5, None: 5.5})


def test_row_order_is_globally_shuffled_and_depends_only_on_seed(docs):
    mixed_df = mix_sources(docs)
    rows = values(mixed_df, "shuffle_key", "doc_id", "copy_no")
    assert (
        rows
        == sorted(rows)
        == values(mix_sources(docs.repartition(5)), "shuffle_key", "doc_id", "copy_no")
    )
    assert len({row[1:] for row in rows}) == len(rows)
    assert sum(a[1] < b[1] for a, b in zip(rows, rows[1:])) / len(
        rows
    ) == pytest.approx(0.5, abs=0.02)
    assert values(mix_sources(docs, seed=1), "doc_id") != [row[1] for row in rows]
    assert not re.search("Python|Pandas|InArrow", executed_plan(mixed_df))


def test_large_rate_does_not_underflow(spark):
    mixed_df = mix_sources(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, [(1, "x", "tiny")]), epochs=5000
    )
    assert mixed_df.count() == pytest.approx(5000, abs=300)


def test_replicates_edge_case_rows_unchanged(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x", "a"),
        (3, "y", "a"),
        (3, "y", "a"),
        (4, "z" * 500_000, "a"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), "copy_no", "rated"
    )
    mixed_df = mix_sources(docs_df, temperature=1.0, epochs=15, annotate=False)
    copy_counts = Counter(values(mixed_df))
    assert mixed_df.columns == docs_df.columns and set(copy_counts) == set(
        values(docs_df)
    )
    assert all(count % 2 == 0 for row, count in copy_counts.items() if row[0] == 3)
    assert dict(mix_sources(docs_df).dtypes)["copy_no"] == "bigint"


def test_handles_empty_inputs_and_rejects_negative_weights(spark, docs):
    assert (
        mix_sources(frame(spark, SOURCE_DOCUMENT_SCHEMA, [])).count()
        == mix_sources(docs, {}).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})
