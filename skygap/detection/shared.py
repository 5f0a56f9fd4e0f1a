"""Resolve aircraft that share an ICAO address into separate tracks, and detect the encounters this reveals.

Each record's trail belongs to one aircraft, so this is a record linkage problem. Each record is linked to
its best dead-reckoning match with the same address, provided the movement is physically plausible and
the registrations do not conflict. Each connected component of records is a track.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_replace

from skygap.detection.encounters import detect
from skygap.detection.positions import IS_COMPLETE_RECORD, extract_airborne_positions
from skygap.functions.geo import (
    KM_PER_DEGREE,
    KM_PER_NAUTICAL_MILE,
    is_valid_lat_lon,
    signed_angle_diff,
)
from skygap.functions.times import HOUR_S
from skygap.operators.columns import with_columns_no_pushdown
from skygap.operators.components import connected_components_with_sizes
from skygap.operators.grid import TOLERANCE_FACTOR, Axis, build_geo_axes, grid_join
from skygap.operators.lookup import lookup_join
from skygap.rules import MAX_KM_PER_S, DEFAULT_RULES, Rules
from skygap.schemas import PAIR_KEY
from skygap.storage.folders import checkpoint, materialize

# Maximum time between linked records; long enough to span two missing minutes.
MAX_LINK_S = 200
# Allowed deviation from the dead-reckoned position: a fixed tolerance plus a fraction of the distance flown.
POSITION_ERROR_KM = 1.0
COURSE_ERROR = 0.5
_MAX_LINK_KM = MAX_LINK_S * MAX_KM_PER_S + POSITION_ERROR_KM
_TICK_S = 40

_PLAUSIBLE, _TOO_FAST = (
    f"(hypot(vx, vy) {op} {MAX_KM_PER_S}D) IS TRUE" for op in ("<=", ">")
)
# Strategies for extrapolating two observations to a common time: (left velocity predicate, right velocity predicate,
# fraction of the time gap over which the left is extrapolated, join cell width in km). Extrapolating one side over
# the whole gap covers a much larger area while the other side stays a point, so those strategies use wider cells.
_LINK_STRATEGIES = (
    (_PLAUSIBLE, _PLAUSIBLE, 0.5, 4),
    (_PLAUSIBLE, "vx IS NULL", 1.0, 32),
    ("vx IS NULL", "true", 0.0, 32),
    (_PLAUSIBLE, _TOO_FAST, 0.0, 32),
    (_TOO_FAST, "true", 1.0, 32),
)
_CELL_JOIN_KEY = ("meeting", "share", "tick", "cell_y", "cell_x")

_OBSERVATION_COLUMNS = ("icao", "reg", "pos_time_ms", "lat", "lon")
_NODE_ID_SQL = f"xxhash64({', '.join(_OBSERVATION_COLUMNS)})"


def assign_tracks(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the complete records with a ``track_id``, which is null unless their ``icao`` is in ``addresses``."""
    shared_addresses = materialize(
        addresses.selectExpr("icao", "true AS is_shared").distinct(), "shared-addresses"
    )
    flagged_records = lookup_join(
        records.filter(IS_COMPLETE_RECORD), shared_addresses, ["icao"], "left"
    ).withColumn("node", expr(_NODE_ID_SQL))
    shared_records = flagged_records.filter("is_shared")

    km_per_s = f"spd * {KM_PER_NAUTICAL_MILE / HOUR_S}D"
    has_velocity = "abs(spd + trak) < double('inf')"
    observations = checkpoint(
        shared_records.filter(is_valid_lat_lon())
        .groupBy("node", *_OBSERVATION_COLUMNS)
        .agg(
            expr(
                f"min({km_per_s} * sin(radians(trak))) FILTER (WHERE {has_velocity}) AS vx"
            ),
            expr(
                f"min({km_per_s} * cos(radians(trak))) FILTER (WHERE {has_velocity}) AS vy"
            ),
        )
        .selectExpr("*", "pos_time_ms / 1000 AS at_s")
    )
    components = connected_components_with_sizes(
        checkpoint(_find_best_links(observations))
    ).select("node", "least_node")
    tracked_records = lookup_join(
        shared_records, components, ["node"], "left"
    ).withColumn("track_id", coalesce("least_node", "node"))
    all_records = tracked_records.unionByName(
        flagged_records.filter("is_shared IS NULL"), allowMissingColumns=True
    )
    return all_records.select(*records.columns, "track_id")


def _find_best_links(observations: DataFrame) -> DataFrame:
    """Return an edge from each observation to its best match, preferring the same registration."""
    expected_dx, expected_dy = (
        f"coalesce(({v} + {v}2) / 2, {v}, {v}2) * (at_s - at_s2)" for v in ("vx", "vy")
    )
    offsets = with_columns_no_pushdown(
        _candidate_links(observations),
        x=signed_angle_diff("lon2", "lon")
        * expr("cos(radians((lat + lat2) / 2))")
        * KM_PER_DEGREE,
        y=expr("lat - lat2") * KM_PER_DEGREE,
        flown_x=expected_dx,
        flown_y=expected_dy,
    )
    return (
        offsets.filter(
            f"hypot(x, y) <= {POSITION_ERROR_KM}D + {MAX_KM_PER_S}D * abs(at_s - at_s2)"
        )
        .selectExpr("*", "hypot(x - flown_x, y - flown_y) AS miss_km")
        .filter(
            f"(miss_km > {POSITION_ERROR_KM}D + {COURSE_ERROR}D * hypot(flown_x, flown_y)) IS NOT TRUE"
        )
        .groupBy(col("node").alias("src"))
        .agg(
            expr(
                "min(struct(reg != reg2, coalesce(miss_km, hypot(x, y)), node2)).node2 AS dst"
            )
        )
    )


def _candidate_links(observations: DataFrame) -> DataFrame:
    """Generate candidate pairs of nearby observations with the same address.

    An observation with a registration is paired with earlier ones. Registration is part of the join key, which avoids
    comparing the many aircraft on a factory-default address. An observation without one is paired with earlier
    unregistered observations and any registered ones whose extrapolated positions can coincide with its own, allowing
    for the full link tolerance. No link is missed, but the result may contain duplicate pairs.
    """
    axes = [Axis("at_s", MAX_LINK_S, cell_reaches=4), *build_geo_axes(_MAX_LINK_KM)]
    within_time_limit = expr(f"abs(at_s - at_s2) <= {MAX_LINK_S}")
    is_earlier = expr("(at_s2, node2) < (at_s, node)")
    registered = observations.filter("reg != ''")
    same_reg_pairs = grid_join(
        registered, registered, ["icao", "reg"], axes, within_time_limit & is_earlier
    ).withColumn("reg2", col("reg"))

    left_cells = _explode_to_cells(
        _dead_reckon_boxes(observations.filter("reg = ''"), first=True),
        observations.columns,
    )
    right_cells = _explode_to_cells(
        _dead_reckon_boxes(observations, first=False), observations.columns
    )
    is_common_tick = expr(f"tick = floor((at_s + share * (at_s2 - at_s)) / {_TICK_S})")
    is_candidate = (
        within_time_limit & is_common_tick & (is_earlier | (col("reg2") != ""))
    )
    missing_reg_pairs = grid_join(
        left_cells,
        right_cells,
        ["icao", *_CELL_JOIN_KEY],
        [Axis("at_s", MAX_LINK_S)],
        is_candidate,
    )
    return same_reg_pairs.unionByName(missing_reg_pairs.select(*same_reg_pairs.columns))


def _dead_reckon_boxes(observations: DataFrame, first: bool) -> DataFrame:
    """Compute the bounding box of reachable positions per observation, link strategy (``meeting``) and ``tick``.

    Bounds are offsets in km from the observation. The boxes of two observations together cover the link tolerance.
    Without a plausible velocity, the aircraft may have moved in any direction at up to ``MAX_KM_PER_S``.
    """
    strategy_structs = ", ".join(
        f"struct({left_predicate if first else right_predicate} AS applies, {strategy_id} AS meeting, {fraction}D AS share, "
        f"{MAX_LINK_S * (fraction if first else 1 - fraction)}D AS span_s, {cell_km / KM_PER_DEGREE}D AS cell_degrees)"
        for strategy_id, (
            left_predicate,
            right_predicate,
            fraction,
            cell_km,
        ) in enumerate(_LINK_STRATEGIES)
    )
    first_tick, last_tick = (
        f"floor((at_s {sign} span_s) / {_TICK_S})" for sign in "-+"
    )
    ticks = with_columns_no_pushdown(
        observations.selectExpr("*", f"inline(array({strategy_structs}))")
        .filter("applies")
        .selectExpr("*", f"explode(sequence({first_tick}, {last_tick})) AS tick"),
        from_s=f"greatest(tick * {_TICK_S} - at_s, -span_s)",
        to_s=f"least((tick + 1) * {_TICK_S} - at_s, span_s)",
        drift_x=f"if({_PLAUSIBLE}, vx, 0)",
        drift_y=f"if({_PLAUSIBLE}, vy, 0)",
        spread=f"if({_PLAUSIBLE}, {COURSE_ERROR}D * hypot(vx, vy), {MAX_KM_PER_S}D)",
    )

    def bound_sql(sql_func: str, sign: str, velocity: str) -> str:
        endpoints = ", ".join(
            f"{velocity} * {seconds} {sign} spread * abs({seconds})"
            for seconds in ("from_s", "to_s")
        )
        return f"{sql_func}({endpoints}) {sign} {TOLERANCE_FACTOR * POSITION_ERROR_KM / 2}D"

    return with_columns_no_pushdown(
        ticks,
        west=bound_sql("least", "-", "drift_x"),
        east=bound_sql("greatest", "+", "drift_x"),
        south=bound_sql("least", "-", "drift_y"),
        north=bound_sql("greatest", "+", "drift_y"),
    )


def _explode_to_cells(boxes: DataFrame, columns: list[str]) -> DataFrame:
    """Explode each box into the grid cells it intersects. Latitude bands wrap around and have fewer cells near the poles."""
    # Links scale longitude at the mean latitude of their two observations, which is within this margin of either.
    lat_margin_deg = _MAX_LINK_KM / 2 / KM_PER_DEGREE
    lat_bounds = (
        f"least(abs(lat) + {lat_margin_deg}D, 90)",
        f"greatest(abs(lat) - {lat_margin_deg}D, 0)",
    )

    def cell_x_sql(sql_func: str, offset_km: str) -> str:
        lon_offsets = ", ".join(
            f"{offset_km} / ({KM_PER_DEGREE}D * cos(radians({lat})))"
            for lat in lat_bounds
        )
        return f"floor((lon + {sql_func}({lon_offsets})) / 360 * around)"

    min_cell_y, max_cell_y = (
        f"floor((lat + {offset_km} / {KM_PER_DEGREE}D) / cell_degrees)"
        for offset_km in ("south", "north")
    )
    lat_bands = with_columns_no_pushdown(
        boxes.selectExpr(
            "*", f"explode(sequence({min_cell_y}, {max_cell_y})) AS cell_y"
        ),
        around="greatest(floor(360 * cos(radians((cell_y + 0.5D) * cell_degrees)) / cell_degrees), 1)",
    )
    return (
        with_columns_no_pushdown(
            lat_bands,
            from_x=cell_x_sql("least", "west"),
            to_x=cell_x_sql("greatest", "east"),
        )
        .selectExpr(
            "*",
            "explode(sequence(from_x, least(to_x, from_x + around - 1))) AS unwrapped",
        )
        .withColumn("cell_x", expr("pmod(unwrapped, around)"))
        .select(*columns, *_CELL_JOIN_KEY)
    )


def extract_track_positions(
    tracked_records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract one airborne position per physical aircraft and second from records with a ``track_id``."""
    return extract_airborne_positions(tracked_records, ["track_id"], rules)


def detect_shared_address_encounters(
    tracked_records: DataFrame, airports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect encounters involving a shared address, including those between two aircraft with the same address.

    In the result, shared addresses are suffixed with ``/`` and the hexadecimal track ID. Pairs with the same
    non-empty registration are excluded, as they are one aircraft whose track was split by a position outlier.
    """
    rekeyed_records = tracked_records.withColumn(
        "icao", expr("concat(icao, '/', coalesce(hex(track_id), ''))")
    )
    return (
        detect(rekeyed_records, airports, rules=rules)
        .filter(
            "NOT (endswith(icao, '/') AND endswith(icao2, '/')) AND (reg != reg2 OR reg = '')"
        )
        .withColumns({name: regexp_replace(name, r"/\z", "") for name in PAIR_KEY})
    )
