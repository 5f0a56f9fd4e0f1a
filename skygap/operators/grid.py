"""Proximity join implemented as an equi-join on grid cells."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skygap.functions.geo import cartesian_km
from skygap.functions.ordering import sort_prefix_sql
from skygap.schemas import second

# Pad each axis's reach so that floating-point error cannot drop a pair at the distance threshold.
TOLERANCE_FACTOR = 1.0001


@dataclass(frozen=True)
class Axis:
    """One dimension of a grid.

    Attributes:
        value: SQL expression for a row's coordinate; it must not be null or NaN.
        reach: Maximum coordinate difference between the rows of a matching pair.
        cell_reaches: Cell width as a multiple of ``reach``. One row in this many is replicated to a second
            cell, so wider cells reduce shuffle size while narrower cells reduce comparisons.
    """

    value: str
    reach: float
    cell_reaches: int = 12

    def __post_init__(self) -> None:
        if self.cell_reaches < 2:
            raise ValueError("a cell must be at least two reaches wide")


def build_geo_axes(max_distance_km: float) -> list[Axis]:
    """Build axes for matching points (``lat``, ``lon``) within a great-circle distance anywhere on Earth.

    Cells are about 16 km wide unless the distance is far from that. Few aircraft share such a cell in one second.
    """
    cell_reaches = min(max(4, int(16 / max_distance_km)), 16)
    return [Axis(coord, max_distance_km, cell_reaches) for coord in cartesian_km()]


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    axes: Sequence[Axis],
    condition: Column,
) -> DataFrame:
    """Join rows that match on the ``on`` keys, are within ``reach`` on every axis, and satisfy ``condition``.

    Each row is assigned to its own cell and replicated to the next one if that is within ``reach``. Matching
    rows therefore share a cell, and are joined only in their first shared cell to avoid duplicate pairs.
    The grid only generates candidates; ``condition`` must be the exact predicate. Columns of ``right``
    other than the join keys get the suffix 2, both in ``condition`` and in the result.

    Hot join keys are spread across cells, and hot cells are split by Spark's skew join.
    """
    left_cells = _explode_to_cells(left, on, axes)
    right_cells = left_cells if right is left else _explode_to_cells(right, on, axes)
    # Express equality on ``on`` as a range so that the cell is the only join key, which enables radix sort.
    key_conditions = [f"a.{key} BETWEEN b.{key} AND b.{key}" for key in on]
    in_first_shared_cell = expr(
        " AND ".join(
            ["a._cell = b._cell", "a._spilled & b._spilled = 0", *key_conditions]
        )
    )
    # Spark's size estimates ignore explodes, so without the hint it might broadcast a large side.
    candidates = left_cells.alias("a").join(
        right_cells.alias("b").hint("merge"), in_first_shared_cell
    )
    # Rename after the join so that both sides of a self-join have the same plan and reuse one shuffle.
    return candidates.selectExpr(
        *(f"a.{name}" for name in left.columns),
        *(f"b.{name} AS {second(name)}" for name in right.columns if name not in on),
    ).filter(condition)


def _explode_to_cells(
    df: DataFrame, on: Sequence[str], axes: Sequence[Axis]
) -> DataFrame:
    """Replicate each row to its grid cells; bit n of ``_spilled`` marks a copy in the next cell along axis n.

    ``_cell`` hashes ``on`` and the cell. Its low bits hold the cell indices modulo 4, so nearby cells never collide.
    """
    position_exprs = []
    overlap_bits = []
    cell_exprs = []
    for n, axis in enumerate(axes):
        position_exprs.append(
            f"({axis.value}) * {1 / (axis.reach * axis.cell_reaches)}D AS _at{n}"
        )
        overlap_bits.append(
            f"if(floor(_at{n} + {TOLERANCE_FACTOR / axis.cell_reaches}D) > floor(_at{n}), {1 << n}, 0)"
        )
        cell_exprs.append(f"floor(_at{n}) + getbit(_spilled, {n})")
    join_key = sort_prefix_sql([*on, *cell_exprs])
    for cell_expr in cell_exprs:
        join_key = f"shiftleft({join_key}, 2) | (({cell_expr}) & 3)"
    return (
        df.selectExpr("*", *position_exprs)
        .selectExpr(
            "*",
            f"explode({_submasks_sql(' | '.join(overlap_bits), len(axes))}) AS _spilled",
        )
        .selectExpr(*df.columns, f"{join_key} AS _cell", "_spilled")
    )


def _submasks_sql(mask: str, num_bits: int) -> str:
    """Build SQL that looks up the array of all submasks of ``mask`` in a constant table."""
    masks = range(1 << num_bits)
    table = (
        f"array({', '.join(str(submask) for submask in masks if submask & supermask == submask)})"
        for supermask in masks
    )
    return f"get(array({', '.join(table)}), {mask})"
