"""Count distinct IDs and find the minimum-cost point in many equal-sized squares, without a pairwise join.

Squares are grouped by the *tile* containing their centre, and each point is replicated to the roughly four tiles whose
squares can contain it. A tile is no wider than a square, so the centres of the squares containing a point form a
*quadrant* of the tile. Cumulative aggregates over quadrants then evaluate all of a tile's squares at once, regardless
of how widely an ID's points are spread.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, to_json

from skygap.operators.lookup import lookup_join
from skygap.storage.folders import materialize

# Dense tiles are split so that each task handles at most roughly this many points and this many squares.
GROUP_ROWS = 200_000
_AXES = ("x", "y")


def aggregate_points_in_squares(
    points: DataFrame,
    squares: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    cost_col: str,
    half_width: float,
    sparse_rows: int,
) -> DataFrame:
    """For each square, aggregate the points with matching keys within ``half_width`` of its centre on both axes.

    Both inputs are read several times. Points must have finite ``x`` and ``y``. Squares must be distinct and have
    finite ``centre_x`` and ``centre_y``.

    Args:
        half_width: Half a square's side length. Must be a power of two so that rounding cannot widen a tile.
        sparse_rows: Tiles with at most this many points are joined directly with their squares.

    Returns:
        One row per non-empty square: ``keys``, its centre, the distinct count of ``id_cols`` as ``found``, and the
        minimum struct of ``cost_col`` and ``id_cols`` as ``least``.
    """
    if math.frexp(half_width)[0] != 0.5:
        raise ValueError(f"the reach must be a power of two, not {half_width!r}")
    square_keys = [*keys, "centre_x", "centre_y"]
    tile_keys = [*keys, "tile_x", "tile_y"]
    squares = squares.selectExpr(
        *square_keys,
        *(
            f"{_tile_index_sql(f'centre_{axis}', half_width)} AS tile_{axis}"
            for axis in _AXES
        ),
    )
    points = _explode_to_tiles(_with_hot_key(points, id_cols), half_width)
    point_counts = points.groupBy(*tile_keys, "crowd").agg(count("*").alias("points"))
    tiles = point_counts.join(
        squares.groupBy(*tile_keys).agg(count("*").alias("squares")), tile_keys
    ).selectExpr(
        *tile_keys,
        "crowd",
        "monotonically_increasing_id() AS tile_no",
        f"points <= {sparse_rows} AS is_sparse",
        f"ceil(points / {GROUP_ROWS}) AS parts",
        f"ceil(squares / {GROUP_ROWS}) AS blocks",
    )
    tiles = materialize(tiles, "tiles")

    def join_to_tiles(selected_tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
        return lookup_join(points, selected_tiles, [*tile_keys, "crowd"]), lookup_join(
            squares, selected_tiles, tile_keys
        )

    point_cols = [*_AXES, cost_col, *id_cols]
    query_cols = [*square_keys, "crowd"]
    sparse_points, tile_squares = join_to_tiles(tiles.filter("is_sparse"))
    sparse_results = (
        lookup_join(
            tile_squares.select("tile_no", *query_cols),
            sparse_points.select("tile_no", *point_cols),
            ["tile_no"],
        )
        .filter(
            " AND ".join(
                f"{axis} BETWEEN centre_{axis} - {half_width}D AND centre_{axis} + {half_width}D"
                for axis in _AXES
            )
        )
        .groupBy(*query_cols)
        .agg(
            count_distinct(struct(*id_cols)).alias("found"),
            F.min(struct(cost_col, *id_cols)).alias("least"),
        )
        .select(*query_cols, "found", "least.*")
    )

    def aggregate_group(group_points: pa.Table, group_squares: pa.Table) -> pa.Table:
        id_counts, min_cost_indices = _sweep_tile(
            group_points, group_squares, id_cols, cost_col, half_width
        )
        results = (
            group_squares.select(query_cols)
            .append_column("found", pa.array(id_counts))
            .filter(id_counts > 0)
        )
        for name in (cost_col, *id_cols):
            results = results.append_column(
                name, group_points[name].take(min_cost_indices)
            )
        return results

    dense_points, tile_squares = join_to_tiles(tiles.filter("NOT is_sparse"))
    point_salt = f"pmod(if(crowd = '', xxhash64({', '.join(id_cols)}), xxhash64(x, y, {cost_col})), parts) AS part"
    square_salt = "pmod(xxhash64(centre_x, centre_y), blocks) AS block"
    left = dense_points.selectExpr(
        "tile_no AS no",
        point_salt,
        "explode(sequence(0, blocks - 1)) AS block",
        *point_cols,
    )
    right = tile_squares.selectExpr(
        "tile_no AS no",
        "explode(sequence(0, parts - 1)) AS part",
        square_salt,
        *query_cols,
    )
    groups = left.groupBy("no", "part", "block").cogroup(
        right.groupBy("no", "part", "block")
    )
    id_count_sql = (
        "sum(if(crowd = '', found, 0)) + size(collect_set(nullif(crowd, ''))) AS found"
    )
    return (
        sparse_results.union(
            groups.applyInArrow(aggregate_group, sparse_results.schema.toNullable())
        )
        .groupBy(*square_keys)
        .agg(expr(id_count_sql), F.min(struct(cost_col, *id_cols)).alias("least"))
    )


def _with_hot_key(points: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Add ``crowd``, which is empty unless an ID has too many points for one task and must be counted separately."""
    hot_keys = points.groupBy(*id_cols).count().filter(col("count") > GROUP_ROWS)
    hot_keys = materialize(
        hot_keys.select(*id_cols, to_json(struct(*id_cols)).alias("crowd")), "crowds"
    )
    return lookup_join(points, hot_keys, id_cols, "left").fillna("", "crowd")


def _tile_index_sql(coordinate: str, half_width: float, offset: int = 0) -> str:
    """Build SQL for a tile index, as a double so that any coordinate fits. The addition normalises negative zero."""
    return f"rint({coordinate} / {2 * half_width}D) + {offset}D"


def _explode_to_tiles(points: DataFrame, half_width: float) -> DataFrame:
    """Replicate each point to every tile whose squares could contain it."""
    for axis in _AXES:
        nearby_tiles = ", ".join(
            _tile_index_sql(axis, half_width, offset) for offset in (-1, 0, 1)
        )
        tile_centre = f"tile_{axis} * {2 * half_width}D"
        points = points.selectExpr(
            "*", f"explode(array_distinct(array({nearby_tiles}))) AS tile_{axis}"
        ).filter(
            f"{axis} BETWEEN {tile_centre} - {half_width}D - {half_width}D AND {tile_centre} + {half_width}D + {half_width}D"
        )
    return points


def _sweep_tile(
    points: pa.Table,
    squares: pa.Table,
    id_cols: Sequence[str],
    cost_col: str,
    half_width: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ID count per square in a tile, and the minimum-cost point's index per non-empty square."""
    num_squares, id_codes = len(squares), np.zeros(len(points), np.int64)
    for name in id_cols:
        ranks = (
            pc.rank(points[name], null_placement="at_start", tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        id_codes = np.unique(id_codes * (len(points) + 1) + ranks, return_inverse=True)[
            1
        ]
    coverage = (
        _compute_axis_coverage(
            points[axis].to_numpy(), squares[f"centre_{axis}"].to_numpy(), half_width
        )
        for axis in _AXES
    )
    (x_ranks, x, from_left), (y_ranks, y, from_below) = coverage
    cost_order = np.lexsort(
        (id_codes, points[cost_col].fill_null(-math.inf).to_numpy())
    )
    cost_order = cost_order[(x[cost_order] > 0) & (y[cost_order] > 0)]
    id_codes, x, y, from_left, from_below = (
        values[cost_order] for values in (id_codes, x, y, from_left, from_below)
    )

    min_ranks = np.full(num_squares, len(cost_order))
    for left, below in product((True, False), repeat=2):
        selected = np.flatnonzero((from_left == left) & (from_below == below))
        oriented_ranks = x_ranks if left else num_squares - 1 - x_ranks, (
            y_ranks if below else num_squares - 1 - y_ranks
        )
        min_ranks = np.minimum(
            min_ranks,
            _aggregate_quadrants(
                np.minimum,
                len(cost_order),
                *oriented_ranks,
                x[selected],
                y[selected],
                selected,
            ),
        )
    id_counts = _aggregate_quadrants(
        np.add,
        0,
        x_ranks,
        y_ranks,
        *_build_signed_quadrants(id_codes, x, y, from_left, from_below, num_squares),
    )
    return id_counts, cost_order[min_ranks[id_counts > 0]]


def _compute_axis_coverage(
    coords: np.ndarray, centres: np.ndarray, half_width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one axis, return square ranks, the number of squares covering each point, and whether they start at rank 0."""
    order = np.argsort(centres)
    first_rank = np.searchsorted(centres[order] + half_width, coords, "left")
    return (
        np.argsort(order),
        np.searchsorted(centres[order] - half_width, coords, "right") - first_rank,
        first_rank == 0,
    )


def _build_signed_quadrants(
    id_codes: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    from_left: np.ndarray,
    from_below: np.ndarray,
    num_squares: int,
) -> list[np.ndarray]:
    """Return widths, heights and signs of lower-left quadrants that sum to 1 over the union of each ID's quadrants.

    Sweeping left to right, each quadrant starts or ends at its edge. Between two edges an ID covers all but
    one gap, which lies between the highest bottom-anchored quadrant and the lowest top-anchored quadrant.
    """
    edges = np.where(from_left, x, num_squares - x)
    order = np.argsort(id_codes * (num_squares + 1) + edges)
    id_codes, edges, y, from_left, from_below = (
        array[order] for array in (id_codes, edges, y, from_left, from_below)
    )
    # Offset each ID's values above the previous ID's so that the running maximum resets per ID.
    id_offsets = id_codes * (num_squares + 1)
    is_last = np.diff(id_codes, append=-1) != 0

    def max_heights_around_edges(heights: np.ndarray) -> np.ndarray:
        prefix_max = (
            np.maximum.accumulate(np.where(from_left, 0, heights) + id_offsets)
            - id_offsets
        )
        suffix_max = (
            np.maximum.accumulate((np.where(from_left, heights, 0) - id_offsets)[::-1])[
                ::-1
            ]
            + id_offsets
        )
        prev_max = np.roll(np.where(is_last, 0, prefix_max), 1)
        next_max = np.where(is_last, 0, np.roll(suffix_max, -1))
        return np.maximum([prev_max, prefix_max], [suffix_max, next_max])

    gap_start = max_heights_around_edges(np.where(from_below, y, 0))
    gap_end = np.maximum(
        gap_start, num_squares - max_heights_around_edges(np.where(from_below, 0, y))
    )
    full_extent = np.full(np.count_nonzero(is_last), num_squares)
    quadrants = [(full_extent, full_extent, 1)]
    for (before, after), sign in ((gap_start, 1), (gap_end, -1)):
        changed = before != after
        quadrants += [
            (edges[changed], before[changed], sign),
            (edges[changed], after[changed], -sign),
        ]
        quadrants.append((full_extent, after[is_last], sign))
    return [
        np.concatenate(arrays)
        for arrays in zip(*(np.broadcast_arrays(*quadrant) for quadrant in quadrants))
    ]


def _aggregate_quadrants(
    agg_func: np.ufunc,
    empty: int,
    x_ranks: np.ndarray,
    y_ranks: np.ndarray,
    widths: np.ndarray,
    heights: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """For each square, aggregate the values of the quadrants whose width and height exceed its ranks.

    Each quadrant is split into one strip per set bit of its width, and each strip is accumulated from the top down.
    """
    levels = len(x_ranks).bit_length()
    size = 1 << levels
    ranks = np.arange(size)
    totals = np.full(size, empty)
    ranks[x_ranks] = y_ranks
    for level in range(levels):
        sort_keys = (np.arange(size) >> level) * size + ranks
        order = np.argsort(sort_keys)
        selected = np.flatnonzero((widths >> level) & (heights > 0))
        strips = (widths[selected] >> level) - 1
        top_indices = (
            np.searchsorted(sort_keys[order], strips * size + heights[selected]) - 1
        )
        partials = np.full(size, empty)
        in_strip = top_indices >= strips << level
        agg_func.at(partials, top_indices[in_strip], values[selected[in_strip]])
        cumulative = agg_func.accumulate(
            partials.reshape(-1, 1 << level)[:, ::-1], axis=1
        )[:, ::-1]
        totals[order] = agg_func(totals[order], cumulative.ravel())
    return totals[x_ranks]
