"""Connected-component analysis of encounters: aircraft groups, multi-aircraft encounters and hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    sort_array,
)

from skygap.functions.geo import is_valid_lat_lon
from skygap.functions.ordering import unordered_pair
from skygap.operators.components import (
    connected_components,
    connected_components_with_sizes,
)
from skygap.rules import SHARED_ADDRESS
from skygap.storage.folders import checkpoint


def _links(log: DataFrame) -> DataFrame:
    """Convert the log to undirected edges, excluding the shared address, which would connect unrelated aircraft."""
    identified = log.filter(
        (col("icao") != SHARED_ADDRESS) & (col("icao2") != SHARED_ADDRESS)
    )
    return identified.selectExpr(
        "least(icao, icao2) AS src",
        "greatest(icao, icao2) AS dst",
        "pos_time",
        "distance",
    )


def find_aircraft_components(log: DataFrame) -> DataFrame:
    """Label each address with its connected component in the encounter graph and the component's size."""
    components = connected_components_with_sizes(
        _links(log).select("src", "dst").distinct()
    )
    return components.selectExpr(
        "node AS icao", "least_node AS group_icao", "nodes AS group_size"
    )


def find_multi_aircraft_encounters(log: DataFrame, min_aircraft: int = 3) -> DataFrame:
    """Return one row per connected component of at least ``min_aircraft`` in each second's encounter graph."""
    edges = (
        _links(log)
        .groupBy("pos_time", "src", "dst")
        .agg(F.min("distance").alias("distance"))
    )
    edges = checkpoint(edges)
    # Pre-aggregate edges by their lower endpoint so the join yields one row per member, regardless of edge count.
    edge_stats = edges.groupBy("pos_time", col("src").alias("node")).agg(
        count("*").alias("links"), F.min("distance").alias("distance")
    )
    return (
        connected_components(edges, ["pos_time"])
        .join(edge_stats, ["pos_time", "node"], "left")
        .groupBy("pos_time", "root")
        .agg(
            F.min("node").alias("first_icao"),
            sort_array(collect_list("node")).alias("members"),
            count("*").alias("aircraft"),
            F.sum("links").alias("links"),
            F.min("distance").alias("min_distance"),
        )
        .filter(col("aircraft") >= min_aircraft)
        .drop("root")
    )


def find_hotspots(
    log: DataFrame, cells_per_degree: int = 8, min_pairs: int = 3
) -> DataFrame:
    """Merge touching cells that each saw at least ``min_pairs`` pairs into hotspots, across longitude 180 too.

    Each dense cell comes with its hotspot's least cell, by row and then column, and its number of cells.
    """
    grid_width = 360 * cells_per_degree
    half_width = 180 * cells_per_degree

    def cell_id_sql(dy: int, dx: int) -> str:
        """Return SQL for the row-major id of the cell ``dy`` rows north and ``dx`` columns east."""
        return f"bigint(cell_y + {dy}) * {grid_width} + pmod(cell_x + {half_width + dx}, {grid_width})"

    cell_y, cell_x = (
        floor(col(axis) * cells_per_degree).cast("int") for axis in ("lat", "lon")
    )
    dense_cells = checkpoint(
        log.filter(is_valid_lat_lon() & (col("lon") < 180))
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(count_distinct(*unordered_pair()).alias("pairs"))
        .filter(col("pairs") >= min_pairs)
        .selectExpr("*", f"{cell_id_sql(0, 0)} AS node")
    )
    # Link each cell to itself and half of its neighbours; the other half are covered by symmetry.
    neighbour_ids = ", ".join(
        cell_id_sql(dy, dx) for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense_cells.selectExpr(
        "node AS src", f"explode(array({neighbour_ids})) AS dst"
    ).join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    return dense_cells.join(connected_components_with_sizes(edges), "node").selectExpr(
        "cell_y",
        "cell_x",
        "pairs",
        f"int(floor(least_node / {grid_width})) AS hotspot_y",
        f"int(pmod(least_node, {grid_width}) - {half_width}) AS hotspot_x",
        "nodes AS hotspot_cells",
    )
