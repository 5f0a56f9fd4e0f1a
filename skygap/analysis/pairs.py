"""Encounter log queries for the map: aircraft pairs, their locations and their closest approaches."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit, struct

from skygap.functions.display import search_form
from skygap.functions.numbers import km_to_rounded_metres
from skygap.functions.ordering import ordered_struct, unordered_pair
from skygap.functions.times import (
    day_bounds,
    parse_day,
    is_between_epoch_and_now,
    utc_day,
)
from skygap.operators.nearest import nearest_candidates
from skygap.rules import HIGH_ALTITUDE_FT
from skygap.schemas import (
    ENCOUNTER_SCHEMA,
    OPTIONAL_COLUMNS,
    PAIR_KEY,
    UNORDERED_PAIR_KEY,
)

# A map view extends this far from its centre and lists at most this many pairs.
VIEW_HALF_WIDTH_DEG = 1
MAX_VIEW_PAIRS = 10_000
ALL_DAYS = "all"
# Columns matched against a search term.
IDENTIFIER_COLUMNS = ("icao", "icao2", "callsign", "callsign2", "reg", "reg2")


def get_closest_rows(
    log: DataFrame, keys: Sequence[str], count_column: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the full row with the minimum distance in each group, along with the group's row count.

    Ties are broken by earliest time, then by the remaining columns from left to right, ascending with nulls
    last. Supports streaming input and any subset of the encounter columns with ``distance`` and ``pos_time``.
    Any ``carried`` columns present in the log are passed through with the selected row.
    """
    input_columns = set(log.columns)
    columns = [
        name for name in (*ENCOUNTER_SCHEMA.names, *carried) if name in input_columns
    ]
    sort_columns = [
        name
        for name in dict.fromkeys(["distance", "pos_time", *columns])
        if name not in keys
    ]
    return (
        log.groupBy(*keys)
        .agg(
            F.min(ordered_struct(sort_columns, OPTIONAL_COLUMNS)).alias("closest"),
            count("*").alias(count_column),
        )
        .selectExpr(
            *(name if name in keys else f"closest.{name}" for name in columns),
            count_column,
        )
    )


def summarize_pairs(log: DataFrame) -> DataFrame:
    """Return each directed pair's closest approach, with its row count as ``num_points``."""
    return get_closest_rows(log, PAIR_KEY, "num_points")


def get_closest_pairs(log: DataFrame, limit: int = MAX_VIEW_PAIRS) -> DataFrame:
    """Return summaries of the ``limit`` closest pairs, closest first.

    The top pairs are selected using just three columns, so only their rows are shuffled at full width.
    """
    sort_columns = ["distance", *PAIR_KEY]
    top_pairs = (
        log.groupBy(*PAIR_KEY)
        .agg(F.min("distance").alias("distance"))
        .orderBy(*sort_columns)
        .limit(limit)
    )
    return (
        summarize_pairs(log.join(top_pairs, list(PAIR_KEY), "left_semi"))
        .orderBy(*sort_columns)
        .limit(limit)
    )


def filter_to_view(
    log: DataFrame, lat: float, lon: float, day: date | str
) -> DataFrame:
    """Keep encounters whose first aircraft is within the view around a point, for one UTC day or ``"all"``.

    Raises:
        ValueError: If the centre is not finite or the day is not a valid date.
    """
    if not (math.isfinite(lat) and math.isfinite(lon)):
        raise ValueError(f"the centre must be finite, got {lat}, {lon}")
    if day == ALL_DAYS:
        log = log.filter(is_between_epoch_and_now())
    else:
        day = parse_day(day, padded=False)
        log = log.filter(col("pos_time").between(*day_bounds(day)))
        if "utc_day" in log.columns:
            # Enable partition pruning when the log is partitioned by day.
            log = log.filter(col("utc_day") == day)
    return log.filter(
        col("lat").between(lat - VIEW_HALF_WIDTH_DEG, lat + VIEW_HALF_WIDTH_DEG)
        & col("lon").between(lon - VIEW_HALF_WIDTH_DEG, lon + VIEW_HALF_WIDTH_DEG)
    )


def get_pairs_near_point(
    log: DataFrame, lat: float, lon: float, day: date | str, limit: int = MAX_VIEW_PAIRS
) -> DataFrame:
    """Return the closest pairs in the view around a point, for one UTC day or ``"all"``."""
    return get_closest_pairs(filter_to_view(log, lat, lon, day), limit)


def get_pairs_above_altitude(
    log: DataFrame, altitude_ft: int = HIGH_ALTITUDE_FT
) -> DataFrame:
    """Return all pairs whose first aircraft was above ``altitude_ft``, closest first."""
    return summarize_pairs(log.filter(col("alt") > altitude_ft)).orderBy(
        "distance", *PAIR_KEY
    )


def get_pair_history(
    log: DataFrame, icao: str, icao2: str, both_orders: bool = False
) -> DataFrame:
    """Return all rows for a directed pair in time order; ``both_orders`` also includes the reversed pair."""
    pair_keys = [(icao, icao2), (icao2, icao)] if both_orders else [(icao, icao2)]
    condition = lit(False)
    for first, second in pair_keys:
        condition |= (col("icao") == first) & (col("icao2") == second)
    return log.filter(condition).orderBy("pos_time")


def filter_by_identifier(
    log: DataFrame, term: str, forgiving: bool = False
) -> DataFrame:
    """Keep rows where an address, callsign or registration equals ``term``.

    If ``forgiving`` is true, matching ignores case and surrounding spaces.
    """
    search_term, identifiers = lit(term), [col(name) for name in IDENTIFIER_COLUMNS]
    if forgiving:
        search_term, identifiers = search_form(search_term), [
            search_form(column) for column in identifiers
        ]
    condition = lit(False)
    for column in identifiers:
        condition |= column == search_term
    return log.filter(condition)


def summarize_unordered_pairs(log: DataFrame) -> DataFrame:
    """Return one summary row per unordered pair, regardless of which aircraft was further south."""
    # Aggregate by second, then day, then pair to limit skew: a pair with very many rows stays
    # distributed across tasks until most of its data has been reduced.
    per_second = log.groupBy(*unordered_pair(), "pos_time").agg(
        count("*").alias("num_points"),
        F.min("distance").alias("distance"),
        expr("bit_or(if(icao <= icao2, 1, 2)) AS orders"),
    )
    per_day = per_second.groupBy(*UNORDERED_PAIR_KEY, utc_day()).agg(
        F.sum("num_points").alias("num_points"),
        count("*").alias("seconds"),
        bit_or("orders").alias("orders"),
        F.min(struct("distance", "pos_time")).alias("closest"),
    )
    return per_day.groupBy(*UNORDERED_PAIR_KEY).agg(
        F.sum("num_points").alias("num_points"),
        F.sum("seconds").alias("seconds"),
        count("*").alias("days_met"),
        expr("bit_count(bit_or(orders)) AS directions"),
        expr("min(closest).distance AS min_distance"),
        expr("min(closest).pos_time AS closest_time"),
    )


def with_nearest_airport(points: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the nearest airport's ``airport_id``, ``code``, ``elevation`` and distance ``airport_m`` to distinct points.

    Distances are compared in whole metres, and ties are broken by the lowest id.
    """
    sites = airports.selectExpr(
        "lat AS site_lat", "lon AS site_lon", "airport_id", "code", "elevation"
    )
    airport = struct(
        km_to_rounded_metres("site_km").alias("airport_m"),
        "airport_id",
        "code",
        "elevation",
    )
    return (
        nearest_candidates(points, sites, tolerance_km=0.001)
        .groupBy(*points.columns)
        .agg(F.min(airport).alias("airport"))
        .select(*points.columns, "airport.*")
    )


def find_nearest_airport_per_pair(log: DataFrame, airports: DataFrame) -> DataFrame:
    """Find the airport nearest to each directed pair's closest approach, and the ``height`` above it."""
    # Columns after lon can be pruned: they only break ties between rows with the same position and altitude.
    pruned_log = log.select(
        *PAIR_KEY, "distance", "pos_time", "reg", "callsign", "alt", "lat", "lon"
    )
    approaches = summarize_pairs(pruned_log).select(*PAIR_KEY, "lat", "lon", "alt")
    return with_nearest_airport(approaches, airports).selectExpr(
        *PAIR_KEY,
        "airport_id",
        "code",
        "airport_m",
        "try_subtract(alt, elevation) AS height",
    )
