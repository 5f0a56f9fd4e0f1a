"""Skew-resistant group aggregation and deduplication that never loads a whole group into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from skygap.llm.support.bloom import MAX_FILTER_BYTES, BloomFilter
from skygap.storage.folders import materialize

_SALT_BUCKETS = 4096


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function. Reads the input twice and drops null-key rows.

    Rows are partially aggregated before the shuffle. The results are joined back on the key and a salt
    derived from the ``salt_by`` column, which distributes a hot key across thousands of tasks.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)).cast("short")
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = salted_df.groupBy(key).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def select_one_per_key(
    df: DataFrame, key: str, order_by: str, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Flag one row to keep per key. Optimized for inputs where most keys are unique.

    The first pass builds a Bloom filter of duplicate keys. In the second, rows that are definitely unique are
    flagged without a shuffle, and the remaining candidates go through an exact aggregation.

    Returns:
        The input rows with ``winner`` (the minimum ``order_by`` value for the key), ``group_size`` and ``won``,
        which is true for exactly one row per key, even with ties.
    """
    candidates_df, unique_df = BloomFilter.of_repeated(df, key, max_filter_bytes).split(
        df, key
    )
    # Materialize the tie-breaker IDs so they stay stable across task retries.
    numbered_df = materialize(
        candidates_df.withColumn("_number", monotonically_increasing_id()), "contested"
    )
    min_rank = F.min(struct(order_by, "_number"))
    aggregated_df = with_group_aggregates(
        numbered_df, key, "_number", _best=min_rank, group_size=count("*")
    )
    flagged_candidates_df = aggregated_df.withColumns(
        {"winner": col("_best")[order_by], "won": F.expr("_best._number = _number")}
    )
    flagged_unique_df = unique_df.withColumns(
        {"winner": col(order_by), "group_size": lit(1).cast("long"), "won": lit(True)}
    )
    return flagged_unique_df.unionByName(flagged_candidates_df.drop("_best", "_number"))
