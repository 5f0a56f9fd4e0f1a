"""Detect flight corridors and the aircraft pairs with recurring encounters in each.

A *flow* is a combination of grid cell, direction and flight phase. It is *dense* if several aircraft used it, not
all at the same time, and its aircraft count is well above that of nearby flows. Dense flows are linked to their
downstream neighbours, and each connected component that spans several cells is a corridor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    struct,
)

from skygap.analysis.pairs import with_nearest_airport
from skygap.detection.encounters import get_encounter_fixes
from skygap.functions.geo import signed_angle_diff
from skygap.functions.ordering import unordered_pair
from skygap.learning.motion import compute_motion_steps
from skygap.operators.components import connected_components_with_sizes
from skygap.operators.lookup import lookup_join
from skygap.rules import LEG_GAP_S
from skygap.schemas import (
    POSITION_FIX_COLUMNS,
    POSITION_KEY,
    UNORDERED_PAIR_KEY,
    second,
)
from skygap.storage.folders import checkpoint

CELLS_PER_DEGREE = 16
# Below this altitude, a steady descent is an approach and a steady climb a departure.
TERMINAL_ALT_FT = 10_000
STEADY_FT_PER_S = 3
PHASES = ("approach", "departure", "low_route", "high_route")
# Minimum ratio of a dense flow's aircraft count to the local mean per flow plus a margin for random variation.
MIN_DENSITY_RATIO = 3
_SQUARE_CELLS = 4
# A component with fewer cells is a crossing or a holding point, not a route.
MIN_CELLS = 3

# (north, east) offsets of the neighbouring cell in each of the eight directions, clockwise from north.
_SECTOR_OFFSETS = ((1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1))
_NUM_SECTORS = len(_SECTOR_OFFSETS)
_NUM_GRID_COLUMNS = 360 * CELLS_PER_DEGREE
_FLOW_KEY = ["cell_y", "cell_x", "sector", "phase"]
_MEAN_LAT_SQL = "sum(lat_sum) / sum(positions)"
_MEAN_LON_SQL = "degrees(atan2(sum(lon_sin), sum(lon_cos)))"


def find_corridors(
    fixes: DataFrame, encounters: DataFrame, airports: DataFrame, min_aircraft: int = 3
) -> DataFrame:
    """Find corridors that span at least ``MIN_CELLS`` cells and have at least ``min_aircraft`` aircraft in every flow.

    Returns:
        One row per corridor with its ``kind`` (one of ``PHASES``), size, centre, mean ``course`` and altitude range;
        its ``path`` as waypoints in flight order; its total and in-encounter position counts; the number of ``pairs``
        with an encounter in it and the ``recurring_pairs`` among them, most frequent first; and the airport nearest
        to its lowest point.
    """
    encounters = checkpoint(
        encounters.select(*POSITION_FIX_COLUMNS, *map(second, POSITION_FIX_COLUMNS))
    )
    encounter_fixes = get_encounter_fixes(encounters).selectExpr(
        *POSITION_KEY, "true AS involved"
    )
    steps = checkpoint(
        _assign_flows(
            compute_motion_steps(fixes).join(
                encounter_fixes, list(POSITION_KEY), "left"
            )
        )
    )
    flow_usage = checkpoint(_aggregate_flow_usage(steps))
    flows = connected_components_with_sizes(
        _links(checkpoint(_find_dense_flows(flow_usage, min_aircraft)))
    )
    flows = checkpoint(flows.withColumnRenamed("least_node", "corridor_id"))
    corridor_usage = lookup_join(flow_usage, flows, ["node"])
    corridors = checkpoint(
        _summarize_corridors(corridor_usage).filter(col("cells") >= MIN_CELLS)
    )
    pair_stats = _aggregate_encounter_pairs(
        lookup_join(steps.filter("involved"), flows, ["node"]), encounters
    )
    return (
        with_nearest_airport(corridors, airports)
        .drop("lat", "lon", "elevation")
        .join(_compute_centrelines(corridor_usage, corridors), "corridor_id")
        .join(pair_stats, "corridor_id", "left")
        .withColumns(
            {
                "pairs": expr("nvl(pairs, 0)"),
                "recurring_pairs": expr("nvl(recurring_pairs, array())"),
            }
        )
    )


def _summarize_corridors(corridor_usage: DataFrame) -> DataFrame:
    return corridor_usage.groupBy(
        "corridor_id", get(lit(list(PHASES)), "phase").alias("kind")
    ).agg(
        F.max("nodes").alias("flows"),
        count_distinct("cell_y", "cell_x").alias("cells"),
        count_distinct("icao").alias("aircraft"),
        F.sum("positions").alias("positions"),
        F.sum("involved").alias("encounter_positions"),
        expr("sum(involved) / sum(positions) AS encounter_rate"),
        expr(f"{_MEAN_LAT_SQL} AS centre_lat"),
        expr(f"{_MEAN_LON_SQL} AS centre_lon"),
        expr("pmod(degrees(atan2(sum(course_sin), sum(course_cos))), 360) AS course"),
        expr("min(lowest).alt AS min_alt"),
        F.max("max_alt").alias("max_alt"),
        expr("min(lowest).lat AS lat"),
        expr("min(lowest).lon AS lon"),
    )


def _compute_centrelines(corridor_usage: DataFrame, corridors: DataFrame) -> DataFrame:
    """Compute the mean position and altitude of each corridor's traffic at cell-width intervals along its course."""
    north_offset = expr("lat_sum / positions - centre_lat")
    east_offset = signed_angle_diff(
        "centre_lon", "degrees(atan2(lon_sin, lon_cos))"
    ) * expr("cos(radians(centre_lat))")
    along_track_offset = north_offset * expr(
        "cos(radians(course))"
    ) + east_offset * expr("sin(radians(course))")
    waypoint_sql = f"struct({_MEAN_LAT_SQL} AS lat, {_MEAN_LON_SQL} AS lon, round(sum(alt_sum) / sum(positions)) AS alt)"
    return (
        lookup_join(
            corridor_usage,
            corridors.select("corridor_id", "centre_lat", "centre_lon", "course"),
            ["corridor_id"],
        )
        .groupBy(
            "corridor_id",
            F.round(along_track_offset * CELLS_PER_DEGREE).alias("station"),
        )
        .agg(expr(f"{waypoint_sql} AS waypoint"))
        .groupBy("corridor_id")
        .agg(
            expr("sort_array(collect_list(struct(station, waypoint))).waypoint AS path")
        )
    )


def _aggregate_encounter_pairs(
    encounter_steps: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Per corridor, count the encounter pairs with either aircraft in it, and list those seen in more than one second."""
    participants = encounters.select(*unordered_pair(), "pos_time").withColumn(
        "icao", explode(array(*UNORDERED_PAIR_KEY))
    )
    pairs = (
        encounter_steps.join(participants, list(POSITION_KEY))
        .groupBy("corridor_id", *UNORDERED_PAIR_KEY)
        .agg(count_distinct("pos_time").alias("seconds"))
    )
    sortable_pair_sql = (
        "struct(-seconds AS place, struct(icao_a, icao_b, seconds) AS pair)"
    )
    return pairs.groupBy("corridor_id").agg(
        count("*").alias("pairs"),
        expr(
            f"sort_array(collect_list({sortable_pair_sql}) FILTER (WHERE seconds > 1)).pair AS recurring_pairs"
        ),
    )


def _flow_id_sql(
    north_offset: str = "0", east_offset: str = "0", sector_offset: str = "0"
) -> str:
    """Build the SQL expression for a flow's ID, with optional cell and sector offsets."""
    cell_id_sql = f"(cell_y + {north_offset}) * {_NUM_GRID_COLUMNS} + pmod(cell_x + {east_offset}, {_NUM_GRID_COLUMNS})"
    return f"(({cell_id_sql}) * {_NUM_SECTORS} + pmod(sector + {sector_offset}, {_NUM_SECTORS})) * {len(PHASES)} + phase"


def _assign_flows(steps: DataFrame) -> DataFrame:
    """Add the flow key and flow ID (``node``) to each step, dropping steps without a course."""
    phase_sql = f"""CASE WHEN alt >= {TERMINAL_ALT_FT} THEN {PHASES.index("high_route")}
        WHEN climb <= {-STEADY_FT_PER_S} THEN {PHASES.index("approach")}
        WHEN climb >= {STEADY_FT_PER_S} THEN {PHASES.index("departure")}
        ELSE {PHASES.index("low_route")} END"""
    return (
        steps.filter("course IS NOT NULL")
        .selectExpr(
            "*",
            f"floor((lat + 90) * {CELLS_PER_DEGREE}) AS cell_y",
            f"pmod(floor(lon * {CELLS_PER_DEGREE}), {_NUM_GRID_COLUMNS}) AS cell_x",
            f"int(rint(course * {_NUM_SECTORS} / 360)) % {_NUM_SECTORS} AS sector",
            f"{phase_sql} AS phase",
        )
        .selectExpr("*", f"{_flow_id_sql()} AS node")
    )


def _aggregate_flow_usage(steps: DataFrame) -> DataFrame:
    """Aggregate steps by flow and aircraft."""
    return steps.groupBy("node", *_FLOW_KEY, "icao").agg(
        count("*").alias("positions"),
        count_if("involved").alias("involved"),
        F.min("pos_time").alias("entered"),
        F.sum("lat").alias("lat_sum"),
        expr("sum(double(alt)) AS alt_sum"),
        *(
            expr(f"sum(sin(radians({angle}))) AS {angle}_sin")
            for angle in ("lon", "course")
        ),
        *(
            expr(f"sum(cos(radians({angle}))) AS {angle}_cos")
            for angle in ("lon", "course")
        ),
        F.min(struct("alt", "lat", "lon")).alias("lowest"),
        F.max("alt").alias("max_alt"),
    )


def _find_dense_flows(flow_usage: DataFrame, min_aircraft: int) -> DataFrame:
    """Return the flows whose aircraft count is well above the local background density.

    With a fixed threshold alone, all airspace would qualify given enough days of traffic.
    """
    neighbourhood_window = Window.partitionBy(
        "phase", *(floor(col(axis) / _SQUARE_CELLS) for axis in ("cell_y", "cell_x"))
    )
    return (
        flow_usage.groupBy("node", *_FLOW_KEY)
        .agg(
            count("*").alias("aircraft"),
            expr("double(max(entered)) - min(entered) AS used_over_s"),
        )
        .withColumn(
            "background",
            F.sum("aircraft").over(neighbourhood_window)
            / (_SQUARE_CELLS**2 * _NUM_SECTORS),
        )
        .filter(f"aircraft >= {min_aircraft} AND used_over_s > {LEG_GAP_S}")
        .filter(f"aircraft >= {MIN_DENSITY_RATIO} * (background + sqrt(background))")
    )


def _links(dense_flows: DataFrame) -> DataFrame:
    """Build edges from each dense flow to itself and to its dense downstream neighbours.

    A neighbour is in the same cell or one of the three ahead, has the same phase, and differs by at most one sector.
    """
    sector_offsets_sql = ", ".join(
        f"struct({north} AS north, {east} AS east)" for north, east in _SECTOR_OFFSETS
    )
    forward_offsets_sql = ", ".join(
        f"array({sector_offsets_sql})[pmod(sector + {delta}, {_NUM_SECTORS})]"
        for delta in (-1, 0, 1)
    )
    return (
        dense_flows.selectExpr(
            "*", f"inline(array(struct(0 AS north, 0 AS east), {forward_offsets_sql}))"
        )
        .selectExpr("*", "explode(array(-1, 0, 1)) AS turn")
        .selectExpr("node AS src", f"{_flow_id_sql('north', 'east', 'turn')} AS dst")
        .join(dense_flows.selectExpr("node AS dst"), "dst", "left_semi")
    )
