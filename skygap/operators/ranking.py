"""Rank rows without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit

from skygap.functions.ordering import sort_prefix_sql
from skygap.operators.lookup import lookup_join


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group by the ``order_by`` SQL expressions, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so each group shuffles at most ``limit`` rows per task
    regardless of its size.
    """
    window = f"PARTITION BY {sort_prefix_sql(keys)}, {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, defined as 1 plus the number of rows with a greater ``count_col``.

    Only the histogram of the counts is sorted. Counts that sum to n have at most
    sqrt(2n) + 1 distinct values, so the histogram stays small at any scale.
    """
    higher_counts_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("_rows"))
        .select(
            count_col,
            (coalesce(F.sum("_rows").over(higher_counts_window), lit(0)) + 1).alias(
                rank_col
            ),
        )
    )
    return lookup_join(df, ranks, [count_col])
