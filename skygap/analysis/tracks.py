"""Per-aircraft track analysis: position jumps, flight legs, and positions around encounters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, sequence

from skygap.detection.encounters import union_fixes_with_counters
from skygap.functions.geo import haversine_km
from skygap.functions.numbers import floor_div
from skygap.functions.ordering import unordered_pair
from skygap.operators.lookup import lookup_join
from skygap.operators.timeline import (
    as_of_join,
    sessionize,
    filter_with_previous,
    with_previous_row,
)
from skygap.rules import LEG_GAP_S, SHARED_ADDRESS
from skygap.schemas import ENCOUNTER_KEY, PAIR_KEY, UNORDERED_PAIR_KEY

# A bucket's bitmask uses one bit per second and must fit in a bigint.
_TIME_BUCKET_S = 60


def step_km() -> Column:
    """Return the great-circle distance in km from the ``previous`` position."""
    return haversine_km("previous.lat", "previous.lon", "lat", "lon")


def find_position_jumps(
    fixes: DataFrame, max_km_per_s: float = 1.0, max_ft_per_s: int = 300
) -> DataFrame:
    """Return positions that imply an impossible speed since the previous position of the same ICAO address."""
    # Timestamps are truncated to whole seconds, so up to one extra second may have elapsed.
    max_elapsed_s = expr("double(pos_time) - previous.pos_time + 1")
    jump_km = step_km()
    jump_ft = expr("abs(alt - previous.alt)")
    is_jump = (jump_km > max_elapsed_s * max_km_per_s) | (
        jump_ft > max_elapsed_s * max_ft_per_s
    )
    return filter_with_previous(fixes, ["icao"], ["lat", "lon", "alt"], is_jump).select(
        "icao",
        "pos_time",
        expr("previous.pos_time AS prev_time"),
        jump_km.alias("jump_km"),
        jump_ft.alias("jump_ft"),
    )


def find_suspect_encounters(encounters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return encounters that are probably feed artefacts, with a flag column for each reason.

    - ``shared_address``: either aircraft uses the shared ICAO address.
    - ``same_registration``: the registrations match, so this is one aircraft under two addresses.
    - ``after_jump``: either position is an implausible jump from that address's previous position.
    """
    jumps = find_position_jumps(fixes)
    for icao_col in PAIR_KEY:
        jump_flags = jumps.selectExpr(
            f"icao AS {icao_col}", "pos_time", f"true AS {icao_col}_jumped"
        )
        encounters = encounters.join(jump_flags, [icao_col, "pos_time"], "left")
    return encounters.selectExpr(
        *ENCOUNTER_KEY,
        "distance",
        f"'{SHARED_ADDRESS}' IN (icao, icao2) AS shared_address",
        "reg = reg2 AND reg != '' AS same_registration",
        "coalesce(icao_jumped, icao2_jumped, false) AS after_jump",
    ).filter("shared_address OR same_registration OR after_jump")


def find_legs(
    fixes: DataFrame, encounters: DataFrame, gap_s: int = LEG_GAP_S
) -> DataFrame:
    """Sessionize each ICAO address's positions into flight legs, with path length and encounter seconds."""
    # A fix in an encounter appears twice, but the duplicate adds zero distance to the path.
    segments = with_previous_row(
        union_fixes_with_counters(fixes, encounters), ["icao"], ["lat", "lon"], gap_s
    ).withColumns(
        {
            "max_alt": col("alt"),
            "path_km": coalesce(step_km(), lit(0.0)),
            "encounter_seconds": col("involved"),
        }
    )
    aggregations = {
        "positions": F.sum,
        "max_alt": F.max,
        "path_km": F.sum,
        "encounter_seconds": F.sum,
    }
    return sessionize(segments, ["icao"], gap_s, aggregations)


def get_positions_around_encounters(
    positions: DataFrame, encounters: DataFrame, margin_s: int = 60
) -> DataFrame:
    """For each unordered pair, return both aircraft's positions within ``margin_s`` of any of its encounters.

    ``in_encounter`` flags the encounter seconds themselves. The seconds needed for a pair are aggregated
    into one bitmask per minute, so overlapping encounter windows do not produce duplicate rows.
    """
    offset = f"int(pos_time - slot * {_TIME_BUCKET_S})"
    first_bit = f"greatest({offset} - {margin_s}, 0)"
    last_bit = f"least({offset} + {margin_s}, {_TIME_BUCKET_S - 1})"
    buckets = sequence(
        floor_div(f"pos_time - {margin_s}", _TIME_BUCKET_S),
        floor_div(f"pos_time + {margin_s}", _TIME_BUCKET_S),
    )
    bucket_masks = (
        encounters.withColumn("slot", explode(buckets))
        .groupBy(*unordered_pair(), "slot")
        .agg(
            expr(
                f"bit_or(shiftleft(2L, {last_bit}) - shiftleft(1L, {first_bit})) AS near_bits"
            ),
            expr(
                f"bit_or(if({offset} BETWEEN 0 AND {_TIME_BUCKET_S - 1}, shiftleft(1L, {offset}), 0)) AS met_bits"
            ),
        )
        .withColumn("icao", explode(array(*UNORDERED_PAIR_KEY)))
    )
    bit_index = f"int(pmod(pos_time, {_TIME_BUCKET_S}))"
    # Spark adds a null filter for a nullable join key, which would force a second shuffle of the positions.
    position_bucket = coalesce(floor_div("pos_time", _TIME_BUCKET_S), lit(0))
    return (
        lookup_join(
            positions.withColumn("slot", position_bucket),
            bucket_masks,
            ["icao", "slot"],
        )
        .filter(f"getbit(near_bits, {bit_index}) = 1")
        .selectExpr(
            *UNORDERED_PAIR_KEY,
            *positions.columns,
            f"getbit(met_bits, {bit_index}) = 1 AS in_encounter",
        )
    )


def add_aircraft_titles(
    encounters: DataFrame, positions: DataFrame, max_age_s: int = 600
) -> DataFrame:
    """Label both aircraft in each encounter with their latest callsign, falling back to the registration.

    ``title_age`` and ``title_age2`` give the callsign's age in seconds, or null if the registration is used.
    """
    encounter_aircraft = encounters.selectExpr(
        *ENCOUNTER_KEY,
        "stack(2, false, icao, reg, true, icao2, reg2) AS (is_other, address, own_reg)",
    )
    callsigns = positions.filter("callsign != ''").selectExpr(
        "icao AS address", "pos_time", "callsign"
    )
    with_titles = as_of_join(
        encounter_aircraft, callsigns, ["address"], max_age_s
    ).selectExpr(
        "*",
        "coalesce(latest.callsign, own_reg) AS title",
        "pos_time - latest.pos_time AS title_age",
    )
    return with_titles.groupBy(*ENCOUNTER_KEY).agg(
        *(
            expr(f"max({name}) FILTER (WHERE {side_filter}) AS {name}{suffix}")
            for side_filter, suffix in (("NOT is_other", ""), ("is_other", "2"))
            for name in ("title", "title_age")
        )
    )
