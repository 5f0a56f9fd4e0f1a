"""Traffic volume metrics, used to distinguish risky airspace from merely busy airspace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from skygap.detection.encounters import union_fixes_with_counters
from skygap.functions.geo import degree_cell, is_valid_lat_lon
from skygap.functions.times import utc_day
from skygap.rules import IS_HIGH

# 2^14 registers: at most 16 KB per sketch, for a standard error below 1%.
SKETCH_BITS = 14


def compute_encounter_rates(fixes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute the fraction of positions involved in an encounter, per one-degree cell and altitude class."""
    return (
        union_fixes_with_counters(fixes, encounters)
        .groupBy(*degree_cell(), expr(f"{IS_HIGH} AS high"))
        .agg(
            F.sum("positions").alias("positions"),
            count_distinct("icao").alias("aircraft"),
            F.sum("involved").alias("involved"),
        )
        .selectExpr("*", "involved / positions AS rate")
    )


def build_aircraft_sketches(records: DataFrame, area_deg: int = 10) -> DataFrame:
    """Count ``records`` and build a HyperLogLog ``sketch`` of their ICAO addresses, per UTC day and area."""
    area_cols = [
        expr(f"int(floor({name} / {area_deg}) * {area_deg}) AS area_{name}")
        for name in ("lat", "lon")
    ]
    # Hash first because the sketch ignores empty strings, which count as valid addresses here.
    address_hash = xxhash64("icao")
    return (
        records.filter(col("icao").isNotNull() & is_valid_lat_lon())
        .groupBy(utc_day("unix_seconds(snapshot_ts)"), *area_cols)
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(address_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``aircraft`` per day and area, per day, per area and overall."""
    day_cols = ["utc_day"]
    area_cols = ["area_lat", "area_lon"]
    return sketches.groupingSets(
        [day_cols + area_cols, day_cols, area_cols, []], *day_cols, *area_cols
    ).agg(
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
    )
