"""Find converging pairs and nearest neighbours beyond the encounter limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor

from skygap.detection.encounters import ALT_DIFF_SQL, within_vertical_limit
from skygap.functions.geo import (
    KM_PER_DEGREE,
    KM_PER_NAUTICAL_MILE,
    haversine_km,
    is_valid_lat_lon,
    signed_angle_diff,
)
from skygap.functions.numbers import is_finite, km_to_rounded_metres
from skygap.functions.times import HOUR_S, utc_day
from skygap.operators.columns import with_columns_no_pushdown
from skygap.operators.grid import TOLERANCE_FACTOR, Axis, build_geo_axes, grid_join
from skygap.operators.lookup import lookup_join
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import POSITION_FIX_COLUMNS
from skygap.storage.folders import materialize

# Scale of the planar projection used to extrapolate courses.
PLANE_KM_PER_DEGREE = 111.2
NEIGHBOUR_RADIUS_M = 20_000
# A search is cheap if a typical aircraft's grid cell, one search radius wide, holds at most this many aircraft per minute.
_SPARSE_AIRCRAFT_THRESHOLD = 50
_AIRCRAFT_DAY_KEY = ("icao", "utc_day")


def find_converging_pairs(
    fixes: DataFrame,
    horizon_s: int = 60,
    max_gap_km: float = 20.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find separated pairs that would have an encounter within ``horizon_s`` at constant heading and speed.

    ``fixes`` must include ``trak`` and ``spd``. Each row has the current separation (``gap_km``), the time to
    the closest point of approach (``seconds_to_go``) and the separation at that point (``miss_km``).
    """
    km_per_s = f"spd * {KM_PER_NAUTICAL_MILE}D / {HOUR_S}"
    with_velocity = fixes.filter(is_finite("trak", "spd")).selectExpr(
        *POSITION_FIX_COLUMNS,
        f"{km_per_s} * sin(radians(trak)) AS east_speed",
        f"{km_per_s} * cos(radians(trak)) AS north_speed",
    )
    # At equal scale, the chord distance never exceeds the planar distance.
    search_radius_km = max_gap_km * KM_PER_DEGREE / PLANE_KM_PER_DEGREE
    is_candidate = (
        within_vertical_limit(rules)
        & _latitude_prefilter(search_radius_km)
        & expr("icao < icao2")
    )
    axes = [
        *build_geo_axes(search_radius_km),
        Axis("alt", rules.vertical_ft, cell_reaches=4),
    ]
    relative_motion = with_columns_no_pushdown(
        grid_join(with_velocity, with_velocity, ["pos_time"], axes, is_candidate),
        x=signed_angle_diff("lon", "lon2")
        * PLANE_KM_PER_DEGREE
        * expr("cos(radians((lat + lat2) / 2))"),
        y=expr("lat2 - lat") * PLANE_KM_PER_DEGREE,
        vx="east_speed2 - east_speed",
        vy="north_speed2 - north_speed",
    )
    closest_approach = with_columns_no_pushdown(
        relative_motion,
        gap_km="sqrt(x * x + y * y)",
        seconds_to_go="try_divide(-(x * vx + y * vy), vx * vx + vy * vy)",
    )
    return (
        closest_approach.withColumn(
            "miss_km", expr("hypot(x + vx * seconds_to_go, y + vy * seconds_to_go)")
        )
        .filter(col("gap_km").between(rules.horizontal_km, max_gap_km))
        .filter(
            f"seconds_to_go > 0 AND seconds_to_go <= {horizon_s} AND miss_km < {rules.horizontal_km}D"
        )
        .selectExpr(
            "icao AS icao_a",
            "icao2 AS icao_b",
            "pos_time",
            "gap_km",
            "seconds_to_go",
            "miss_km",
        )
    )


def choose_search_radii(
    records: DataFrame, max_radius_m: int = NEIGHBOUR_RADIUS_M
) -> list[int]:
    """Choose radii for ``find_nearest_neighbours`` by traffic density; sparse traffic needs only ``max_radius_m``."""
    cell_keys = [
        floor(col(axis) * KM_PER_DEGREE * 1000 / max_radius_m)
        for axis in ("lat", "lon")
    ]
    by_cell = records.filter(is_valid_lat_lon()).groupBy("snapshot_ts", *cell_keys)
    cell_counts = by_cell.agg(count_distinct("icao").cast("double").alias("aircraft"))
    weighted_density = (
        cell_counts.agg(
            expr("try_divide(sum(aircraft * aircraft), sum(aircraft))")
        ).first()[0]
        or 0
    )
    radii = [max_radius_m]
    while (
        weighted_density * (radii[0] / max_radius_m) ** 2 > _SPARSE_AIRCRAFT_THRESHOLD
    ):
        radii.insert(0, radii[0] // 4)
    return radii


def find_nearest_neighbours(
    fixes: DataFrame, radii_m: Sequence[int] = (NEIGHBOUR_RADIUS_M,)
) -> DataFrame:
    """Return the position count (``positions``) and nearest neighbour for each aircraft and UTC day.

    ``radii_m`` must be ascending, and the last radius bounds the search. Smaller radii do not affect the
    result: an aircraft matched within one is excluded from the wider searches for that day, which
    avoids long-range comparisons in dense traffic.
    """
    daily_stats = fixes.groupBy("icao", utc_day()).agg(count("*").alias("positions"))
    unmatched_fixes = fixes
    for radius_m in radii_m[:-1]:
        matches = materialize(
            _find_nearest_within_radius(unmatched_fixes, fixes, radius_m), "neighbours"
        )
        unmatched_fixes = lookup_join(
            unmatched_fixes.select("*", utc_day()),
            matches,
            _AIRCRAFT_DAY_KEY,
            "left_anti",
        ).drop("utc_day")
        daily_stats = daily_stats.unionByName(matches, allowMissingColumns=True)
    return (
        daily_stats.unionByName(
            _find_nearest_within_radius(unmatched_fixes, fixes, radii_m[-1]),
            allowMissingColumns=True,
        )
        .groupBy(*_AIRCRAFT_DAY_KEY)
        .agg(F.sum("positions").alias("positions"), F.min("nearest").alias("nearest"))
        .select(*_AIRCRAFT_DAY_KEY, "positions", "nearest.*")
        .selectExpr(
            *_AIRCRAFT_DAY_KEY,
            "positions",
            "icao2 AS other_icao",
            "pos_time",
            "distance_m",
            "alt_diff",
        )
    )


def _find_nearest_within_radius(
    query_fixes: DataFrame, fixes: DataFrame, radius_m: int
) -> DataFrame:
    """Find the ``nearest`` neighbour within ``radius_m``, if any, for each aircraft and day in ``query_fixes``."""
    search_radius_km = (radius_m + 0.5) / 1000
    is_candidate = _latitude_prefilter(search_radius_km) & expr("icao != icao2")
    pairs = grid_join(
        query_fixes, fixes, ["pos_time"], build_geo_axes(search_radius_km), is_candidate
    )
    return (
        with_columns_no_pushdown(pairs, distance_m=km_to_rounded_metres(haversine_km()))
        .filter(col("distance_m") <= radius_m)
        .groupBy("icao", utc_day())
        .agg(
            expr(
                f"min(struct(distance_m, pos_time, icao2, {ALT_DIFF_SQL} AS alt_diff)) AS nearest"
            )
        )
    )


def _latitude_prefilter(search_radius_km: float) -> Column:
    """Return a cheap latitude predicate that rejects most distant candidates before any trigonometry."""
    return (
        expr("abs(lat - lat2)") <= search_radius_km * TOLERANCE_FACTOR / KM_PER_DEGREE
    )
