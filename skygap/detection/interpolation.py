"""Detect encounters between aircraft that never reported in the same second by interpolating short track gaps.

Interpolating every gap before the join would increase the row count about tenfold. Instead, tracks are
split into short subsegments, these are self-joined to find candidate pairs, and positions are
interpolated only for the seconds in which a pair overlaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, sequence

from skygap.detection.airports import exclude_airport_traffic
from skygap.detection.encounters import within_radius
from skygap.functions.geo import KM_PER_DEGREE, cartesian_km, haversine_km
from skygap.functions.numbers import floor_div, km_to_rounded_metres
from skygap.functions.ordering import unordered_pair
from skygap.operators.columns import with_columns_no_pushdown
from skygap.operators.grid import TOLERANCE_FACTOR, Axis, grid_join
from skygap.operators.timeline import with_previous_row
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import second

# Maximum time and latitude/longitude difference between consecutive fixes for a gap to be interpolated.
MAX_GAP_S, MAX_GAP_DEG = 30, 1
# Time bucket size and maximum subsegment length. A subsegment never crosses a bucket boundary.
_SLOT_S, _STRETCH_KM = 60, 3.0

_SEGMENT_COLUMNS = (
    "icao",
    "start_time",
    "start_lat",
    "start_lon",
    "start_alt",
    "end_time",
    "end_lat",
    "end_lon",
    "end_alt",
)
_AIRCRAFT_COLUMNS = ("icao", "lat", "lon", "alt", "added")


def detect_interpolated_encounters(
    fixes: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect encounters by distance among reported and interpolated fixes; ``added`` and ``added2`` flag the latter."""
    overlap_seconds = expr(
        "sequence(greatest(first_time, first_time2), least(last_time, last_time2))"
    )
    pair_seconds = _find_candidate_segment_pairs(
        _split_segments_by_time_bucket(_build_segments(fixes)), rules
    ).withColumn("pos_time", explode(overlap_seconds))
    interpolated = pair_seconds.selectExpr(
        "pos_time", *_interpolate_fix_sql(""), *_interpolate_fix_sql("2")
    )
    left_cols = ", ".join(_AIRCRAFT_COLUMNS)
    right_cols = ", ".join(map(second, _AIRCRAFT_COLUMNS))
    symmetric_pairs = interpolated.selectExpr(
        "pos_time",
        f"stack(2, {left_cols}, {right_cols}, {right_cols}, {left_cols}) AS ({left_cols}, {right_cols})",
    )
    return exclude_airport_traffic(
        symmetric_pairs.filter(within_radius(rules)), airports, rules
    )


def summarize_interpolated_pairs(
    fixes: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate encounters per aircraft pair; ``reported_seconds`` counts seconds with neither fix interpolated."""
    return (
        detect_interpolated_encounters(fixes, airports, rules)
        .groupBy(*unordered_pair())
        .agg(
            count("*").alias("seconds"),
            expr("count_if(NOT added AND NOT added2) AS reported_seconds"),
            F.min("pos_time").alias("first_time"),
            F.max("pos_time").alias("last_time"),
            km_to_rounded_metres(F.min(haversine_km())).alias("min_distance_m"),
        )
    )


def _build_segments(fixes: DataFrame) -> DataFrame:
    """Build the segment ending at each fix, covering the interval ``(start_time, end_time]``.

    If the preceding gap is not interpolated, the fix gets a stationary one-second segment.
    """
    can_interpolate = (
        f"greatest(abs(lat - previous.lat), abs(lon - previous.lon)) <= {MAX_GAP_DEG}"
    )
    return (
        with_previous_row(fixes, ["icao"], ["lat", "lon", "alt"], MAX_GAP_S)
        .selectExpr(
            "*",
            f"if({can_interpolate}, previous, struct(pos_time - 1 AS pos_time, lat, lon, alt)) AS start",
        )
        .select("icao", "start.*", "pos_time", "lat", "lon", "alt")
        .toDF(*_SEGMENT_COLUMNS)
    )


def _split_segments_by_time_bucket(segments: DataFrame) -> DataFrame:
    """Split segments into subsegments with ``first_time``, ``last_time``, a time bucket (``slot``) and a midpoint."""
    # Use the largest possible longitude scale along the segment so the distance is never underestimated.
    east_deg = f"(end_lon - start_lon) * cos(radians(greatest(abs(end_lat) - {MAX_GAP_DEG}, 0)))"
    km_per_s = f"sqrt(pow(end_lat - start_lat, 2) + pow({east_deg}, 2)) * {KM_PER_DEGREE}D / (end_time - start_time)"
    subsegment_s = (
        f"1 + floor({_STRETCH_KM}D / greatest({km_per_s}, {_STRETCH_KM / MAX_GAP_S}D))"
    )
    buckets = sequence(
        floor_div("start_time + 1", _SLOT_S), floor_div("end_time", _SLOT_S)
    )
    first_in_bucket = f"greatest(start_time + 1, slot * {_SLOT_S})"
    last_in_bucket = f"least(end_time, (slot + 1) * {_SLOT_S} - 1)"
    subsegments = (
        segments.withColumn("stretch_s", expr(subsegment_s))
        .withColumn("slot", explode(buckets))
        .selectExpr(
            "*",
            f"explode(sequence({first_in_bucket}, {last_in_bucket}, stretch_s)) AS first_time",
        )
    )
    midpoint_fraction = "(first_time - start_time + (last_time - first_time) / 2) / (end_time - start_time)"
    return with_columns_no_pushdown(
        subsegments, last_time=f"least(first_time + stretch_s - 1, {last_in_bucket})"
    ).selectExpr(
        *_SEGMENT_COLUMNS,
        "slot",
        "first_time",
        "last_time",
        *(
            f"start_{axis} + (end_{axis} - start_{axis}) * {midpoint_fraction} AS mid_{axis}"
            for axis in ("lat", "lon")
        ),
    )


def _find_candidate_segment_pairs(subsegments: DataFrame, rules: Rules) -> DataFrame:
    """Find subsegment pairs from different aircraft that overlap in time and may be within the encounter limits."""
    search_radius_km = rules.horizontal_km + _STRETCH_KM
    is_candidate = expr(
        f"""
        first_time <= last_time2 AND first_time2 <= last_time AND icao < icao2
        AND least(start_alt, end_alt) - greatest(start_alt2, end_alt2) <= {rules.vertical_ft}
        AND least(start_alt2, end_alt2) - greatest(start_alt, end_alt) <= {rules.vertical_ft}"""
    )
    midpoint_distance_km = haversine_km("mid_lat", "mid_lon", "mid_lat2", "mid_lon2")
    axes = [
        Axis(coord, search_radius_km, cell_reaches=8)
        for coord in cartesian_km("mid_lat", "mid_lon")
    ]
    return grid_join(
        subsegments,
        subsegments,
        ["slot"],
        axes,
        is_candidate & (midpoint_distance_km <= search_radius_km * TOLERANCE_FACTOR),
    )


def _interpolate_fix_sql(suffix: str) -> list[str]:
    """Return SQL that interpolates the fix at ``pos_time`` on the segment whose columns end in ``suffix``."""
    start_time = f"start_time{suffix}"
    end_time = f"end_time{suffix}"
    is_interpolated = f"pos_time != {end_time}"

    def interpolate(name: str) -> str:
        start = f"double(start_{name}{suffix})"
        end = f"end_{name}{suffix}"
        return f"{start} + ({end} - {start}) * (pos_time - {start_time}) / ({end_time} - {start_time})"

    return [
        f"icao{suffix}",
        f"if({is_interpolated}, {interpolate('lat')}, end_lat{suffix}) AS lat{suffix}",
        f"if({is_interpolated}, {interpolate('lon')}, end_lon{suffix}) AS lon{suffix}",
        f"if({is_interpolated}, floor({interpolate('alt')}), end_alt{suffix}) AS alt{suffix}",
        f"{is_interpolated} AS added{suffix}",
    ]
