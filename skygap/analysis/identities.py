"""Detect ICAO addresses shared by several aircraft and build the identity history of each address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from skygap.functions.display import null_if_empty
from skygap.functions.numbers import finite, floor_div
from skygap.functions.times import DAY_S


def find_conflicting_addresses(
    records: DataFrame, max_spread_deg: float = 1.0
) -> DataFrame:
    """Find addresses with multiple registrations, or latitudes too far apart for one aircraft, in the same minute."""
    per_minute = (
        records.filter("icao IS NOT NULL")
        .groupBy("icao", "snapshot_ts")
        .agg(
            count_distinct(null_if_empty("reg")).alias("regs"),
            (F.max(finite("lat")) - F.min(finite("lat"))).alias("spread"),
        )
    )
    conflict_ts = when(
        (col("regs") > 1) | (col("spread") > max_spread_deg), col("snapshot_ts")
    )
    return (
        per_minute.groupBy("icao")
        .agg(
            count("*").alias("minutes_seen"),
            count(conflict_ts).alias("clash_minutes"),
            F.min(conflict_ts).alias("first_clash"),
            F.max("regs").alias("max_regs"),
        )
        .filter("clash_minutes > 0")
    )


def build_identity_history(records: DataFrame, block_s: int = DAY_S) -> DataFrame:
    """Build an SCD Type 2 history of each address's registration and callsign.

    A period runs from ``valid_from`` until the next one starts; the last has a null ``valid_to``. Periods are
    computed within time blocks, and only each block's first and last are then merged across blocks per address.
    """
    snapshots = (
        records.filter("icao != '' AND reg != '' AND callsign != ''")
        .groupBy("icao", col("snapshot_ts").alias("valid_from"))
        .agg(F.min(struct("reg", "callsign")).alias("identity"))
        .selectExpr("*", "timestamp(NULL) AS valid_to", "1 AS snapshots")
    )
    block_periods = _merge_unchanged_periods(
        snapshots.withColumn("_block", floor_div("unix_seconds(valid_from)", block_s))
    )
    regrouped_periods = block_periods.withColumn(
        "_block", expr("if(_period = 1 OR valid_to IS NULL, NULL, _block)")
    )
    return _merge_unchanged_periods(regrouped_periods).select(
        "icao", "valid_from", "valid_to", "identity.*", "snapshots"
    )


def _merge_unchanged_periods(periods: DataFrame) -> DataFrame:
    """Per address and ``_block``, close each open period when the next starts, merging them if the identity matches."""
    window = Window.partitionBy("icao", "_block").orderBy("valid_from")
    is_continuation = (lag("identity").over(window) == col("identity")) & lag(
        "valid_to"
    ).over(window).isNull()
    period_end = coalesce("valid_to", lead("valid_from").over(window))
    return (
        periods.withColumns(
            {"_opens": when(is_continuation, 0).otherwise(1), "_until": period_end}
        )
        .withColumn("_period", F.sum("_opens").over(window))
        .groupBy("icao", "_block", "_period", "identity")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("_until", "valid_from").alias("valid_to"),
            F.sum("snapshots").alias("snapshots"),
        )
    )
