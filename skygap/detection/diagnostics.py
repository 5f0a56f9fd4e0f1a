"""Detection diagnostics: row counts by stage, effects of overlapping trails, and threshold sensitivity."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_distinct, explode, lit

from skygap.detection.airports import add_airport_zone_flag
from skygap.detection.encounters import (
    find_box_pairs,
    detect_encounters_from_positions,
    detect_encounters_by_distance,
)
from skygap.detection.positions import (
    IS_COMPLETE_POINT,
    IS_COMPLETE_RECORD,
    POINT_COUNT_SQL,
    filter_airborne,
    extract_airborne_positions,
    deduplicate_points,
    trail_points,
)
from skygap.functions.numbers import total
from skygap.functions.ordering import unordered_pair
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import (
    ENCOUNTER_KEY,
    POSITION_FIX_COLUMNS,
    PAIR_KEY,
    UNORDERED_PAIR_KEY,
)

DETECTION_STAGES = (
    "records",
    "complete_records",
    "points",
    "distinct_points",
    "complete_points",
    "positions",
    "box_pairs",
    "near_pairs",
    "encounters",
)


def count_rows_by_stage(
    records: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each stage in ``DETECTION_STAGES``."""
    points = trail_points(records)
    # Pairing needs only timestamped points. Counting the rest separately lets counts and pairs reuse a shuffle.
    timestamped_points = deduplicate_points(
        points.filter("pos_time IS NOT NULL"), columns=POSITION_FIX_COLUMNS
    )
    null_time_points = points.filter("pos_time IS NULL").select("icao").distinct()
    pairs = add_airport_zone_flag(
        find_box_pairs(filter_airborne(timestamped_points, rules), rules=rules),
        airports,
        "at_airport",
        rules=rules,
    )
    is_near = f"distance < {rules.horizontal_km}D"
    stage_counts = [
        _sums(
            records,
            records="1",
            complete_records=f"int({IS_COMPLETE_RECORD})",
            points=f"if({IS_COMPLETE_RECORD}, {POINT_COUNT_SQL}, 0)",
        ),
        _sums(null_time_points, distinct_points="1"),
        _sums(
            timestamped_points,
            distinct_points="1",
            complete_points=f"int({IS_COMPLETE_POINT})",
            positions=f"int({IS_COMPLETE_POINT} AND alt > {rules.floor_ft})",
        ),
        _sums(
            pairs,
            box_pairs="1",
            near_pairs=f"int({is_near})",
            encounters=f"int({is_near} AND NOT at_airport)",
        ),
    ]
    return (
        reduce(DataFrame.unionByName, stage_counts)
        .groupBy(
            array_position(lit(list(DETECTION_STAGES)), col("stage"))
            .cast("int")
            .alias("stage_no"),
            "stage",
        )
        .agg(F.sum("row_count").alias("row_count"))
        .orderBy("stage_no")
    )


def _sums(df: DataFrame, **stage_exprs: str) -> DataFrame:
    totals = df.agg(*(total(expr).alias(stage) for stage, expr in stage_exprs.items()))
    return totals.unpivot([], list(stage_exprs), "stage", "row_count")


def measure_overlap_inflation(
    records: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare per-snapshot detection with cross-snapshot detection for each directed pair.

    The excess of ``snapshot_points`` over ``snapshot_seconds`` counts duplicates from overlapping trails.
    ``missed_seconds`` counts encounters whose two positions never appeared in the same snapshot.
    """

    def detect_in_scope(*scope: str) -> DataFrame:
        return detect_encounters_from_positions(
            extract_airborne_positions(records, scope, rules, POSITION_FIX_COLUMNS),
            airports,
            scope,
            rules,
        )

    per_snapshot = detect_in_scope("snapshot_ts").selectExpr(
        *ENCOUNTER_KEY, "1 AS alone", "0 AS joint"
    )
    cross_snapshot = detect_in_scope().selectExpr(
        *ENCOUNTER_KEY, "0 AS alone", "1 AS joint"
    )
    return (
        per_snapshot.unionByName(cross_snapshot)
        .groupBy(*ENCOUNTER_KEY)
        .agg(F.sum("alone").alias("alone"), F.sum("joint").alias("joint"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("alone").alias("snapshot_points"),
            F.expr("count_if(alone > 0) AS snapshot_seconds"),
            F.sum("joint").alias("joint_points"),
            F.expr("count_if(alone = 0) AS missed_seconds"),
        )
    )


def sweep_thresholds(
    fixes: DataFrame,
    airports: DataFrame,
    thresholds_m: Sequence[int] = (150, 500, 1000, 2000, 5000),
    thresholds_ft: Sequence[int] = (100, 500, 1000, 2000),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count encounters, pairs and aircraft for every combination of horizontal and vertical thresholds.

    Aircraft are paired once, using the widest thresholds. Each pair's encounter seconds are pre-aggregated
    by the tightest thresholds they satisfy, and only those counts are replicated to the wider combinations.
    """
    widest_rules = replace(
        rules, horizontal_km=max(thresholds_m) / 1000, vertical_ft=max(thresholds_ft)
    )
    tightest_m_sql = " ".join(
        f"WHEN distance < {threshold / 1000}D THEN {threshold}"
        for threshold in sorted(thresholds_m)
    )
    tightest_ft_sql = " ".join(
        f"WHEN alt_diff < {threshold} THEN {threshold}"
        for threshold in sorted(thresholds_ft)
    )

    def explode_thresholds(df: DataFrame) -> DataFrame:
        df = df.withColumn("limit_m", explode(lit(list(thresholds_m))))
        return df.withColumn("limit_ft", explode(lit(list(thresholds_ft))))

    pair_counts = (
        detect_encounters_by_distance(fixes, airports, widest_rules)
        .selectExpr(
            "icao",
            "icao2",
            f"CASE {tightest_m_sql} END AS least_m",
            f"CASE {tightest_ft_sql} END AS least_ft",
        )
        .groupBy(*unordered_pair(), "least_m", "least_ft")
        .count()
    )
    per_aircraft = (
        explode_thresholds(pair_counts)
        .filter("limit_m >= least_m AND limit_ft >= least_ft")
        .groupBy("limit_m", "limit_ft", *UNORDERED_PAIR_KEY)
        .agg(F.sum("count").alias("seconds"))
        .selectExpr(
            "limit_m",
            "limit_ft",
            "seconds",
            "posexplode(array(icao_a, icao_b)) AS (side, icao)",
        )
    )
    threshold_grid = explode_thresholds(
        fixes.sparkSession.range(1, numPartitions=1)
    ).drop("id")
    return (
        per_aircraft.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("limit_m", "limit_ft")
        .agg(
            total("if(side = 0, seconds, 0)").alias("encounters"),
            F.expr("count_if(side = 0) AS pairs"),
            count_distinct("icao").alias("aircraft"),
        )
    )
