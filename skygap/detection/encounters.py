"""Detect encounters by pairing aircraft that are near each other in the same second."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skygap.detection.airports import exclude_airport_traffic
from skygap.detection.positions import (
    filter_airborne,
    extract_airborne_positions,
    deduplicate_points,
)
from skygap.functions.geo import haversine_km, is_valid_lat_lon
from skygap.operators.grid import Axis, build_geo_axes, grid_join
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import POSITION_FIX_COLUMNS, second

ALT_DIFF_SQL = "abs(alt - alt2)"


def in_box(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the second aircraft is north of the first and within the bounding box (no wraparound)."""
    return expr(
        f"lat < lat2 AND abs(lat - lat2) <= {rules.box_deg}D AND abs(lon - lon2) <= {rules.box_deg}D"
    )


def within_vertical_limit(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the altitude difference is below the vertical threshold."""
    return expr(f"{ALT_DIFF_SQL} < {rules.vertical_ft}")


def within_radius(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the pair is within both thresholds and in ascending order of latitude, then ICAO address."""
    is_ordered = expr("lat < lat2 OR (lat = lat2 AND icao < icao2)")
    return (
        is_ordered
        & within_vertical_limit(rules)
        & (haversine_km() < rules.horizontal_km)
    )


def find_box_pairs(
    positions: DataFrame, scope: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return pairs within the bounding box and the vertical threshold, southern aircraft first.

    ``positions`` must be unique by ``scope``, ICAO address and second, so that two rows in the same
    second are different aircraft. The result has the ``scope`` columns, the remaining columns of both
    positions, ``alt_diff`` and ``distance``.
    """
    return _self_join_positions(
        positions, scope, rules, in_box(rules) & within_vertical_limit(rules)
    )


def find_near_pairs(
    positions: DataFrame, scope: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the bounding-box pairs that are also within the horizontal threshold."""
    is_near = (
        in_box(rules)
        & within_vertical_limit(rules)
        & (haversine_km() < rules.horizontal_km)
    )
    return _self_join_positions(positions, scope, rules, is_near)


def _self_join_positions(
    positions: DataFrame, scope: Sequence[str], rules: Rules, condition: Column
) -> DataFrame:
    axes = [Axis("lat", rules.box_deg), Axis("lon", rules.box_deg)]
    position_cols = [name for name in positions.columns if name not in scope]
    return (
        grid_join(positions, positions, [*scope, "pos_time"], axes, condition)
        .withColumns(
            {
                "pos_time2": col("pos_time"),
                "alt_diff": expr(ALT_DIFF_SQL),
                "distance": haversine_km(),
            }
        )
        .selectExpr(
            *scope, *position_cols, *map(second, position_cols), "alt_diff", "distance"
        )
    )


def detect_encounters_from_positions(
    positions: DataFrame,
    airports: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return near pairs excluding airport traffic, with one row per aircraft pair and second."""
    return exclude_airport_traffic(
        find_near_pairs(positions, scope, rules), airports, rules
    )


def encounters_in_points(
    points: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect encounters in trail points. The input must include all points for each second it covers."""
    return detect_encounters_from_positions(
        filter_airborne(deduplicate_points(points), rules), airports, rules=rules
    )


def detect(
    records: DataFrame,
    airports: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect encounters in the records' trails.

    The ``scope`` columns are extra join keys: ``["file_id"]`` processes each file independently,
    while the default processes all records together and deduplicates seconds across overlapping trails.
    """
    return detect_encounters_from_positions(
        extract_airborne_positions(records, scope, rules), airports, scope, rules
    )


def detect_encounters_by_distance(
    fixes: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Encounters by great-circle distance alone, across longitude 180 and the poles too.

    The first aircraft is the southern one, or at equal latitudes the one with the lesser address.
    ``missed`` marks the encounters that the degree box overlooks.
    """
    pairs = grid_join(
        fixes,
        fixes,
        ["pos_time"],
        build_geo_axes(rules.horizontal_km),
        within_radius(rules),
    )
    return exclude_airport_traffic(pairs, airports, rules).withColumns(
        {
            "alt_diff": expr(ALT_DIFF_SQL),
            "distance": haversine_km(),
            "missed": ~in_box(rules),
        }
    )


def get_encounter_fixes(encounters: DataFrame) -> DataFrame:
    """Return the distinct fixes with valid coordinates from either side of any encounter."""
    unpivot_sql = f"stack(2, {', '.join([*POSITION_FIX_COLUMNS, *map(second, POSITION_FIX_COLUMNS)])}) AS ({', '.join(POSITION_FIX_COLUMNS)})"
    return encounters.selectExpr(unpivot_sql).filter(is_valid_lat_lon()).distinct()


def union_fixes_with_counters(fixes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Union all fixes (``positions`` = 1) with the fixes involved in an encounter (``involved`` = 1).

    Summing these counters compares encounters with total traffic without a join.
    """
    encounter_fixes = get_encounter_fixes(encounters).selectExpr(
        "*", "0 AS positions", "1 AS involved"
    )
    return fixes.selectExpr(
        *POSITION_FIX_COLUMNS, "1 AS positions", "0 AS involved"
    ).unionByName(encounter_fixes)
