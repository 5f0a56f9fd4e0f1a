"""Simplify tracks for rendering, keeping the linear interpolation error within a fixed tolerance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skygap.functions.numbers import floor_div
from skygap.functions.times import DAY_S
from skygap.rules import LEG_GAP_S
from skygap.schemas import POSITION_FIX_COLUMNS, POSITION_KEY
from skygap.storage.folders import materialize

# Multi-day flights are simplified in chunks of up to about this many fixes (twelve days at 1 Hz).
FIXES_PER_CHUNK = 2**20
# Minimum number of fixes a task buffers, and number of segments tested per search step.
_FIXES_PER_BATCH = DAY_S
_SEGMENTS_PER_STEP = 30_000


def thin_tracks(
    fixes: DataFrame,
    tolerance_deg: float = 0.001,
    tolerance_ft: float = 100.0,
    gap_s: int = LEG_GAP_S,
    stretch_fixes: int = FIXES_PER_CHUNK,
) -> DataFrame:
    """Keep the fewest fixes needed to reconstruct the rest, within the tolerances, by interpolating in time.

    The first and last fix of every leg are kept. An address's fixes are partitioned only at midnights that no
    leg crosses, except that very long legs are split about every ``stretch_fixes`` fixes to bound task memory.
    """
    # Shrink the tolerances slightly so they hold regardless of floating-point rounding during interpolation.
    tolerances = np.array([[tolerance_deg], [tolerance_deg], [tolerance_ft]]) * (
        1 - 1e-9
    )

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for legs, is_leg_end in _rebatch_by_leg(batches, gap_s):
            values = (
                np.stack([legs[name].to_numpy() for name in ("lat", "lon", "alt")])
                / tolerances
            )
            yield legs.select(POSITION_FIX_COLUMNS).take(
                simplify_polyline(legs["pos_time"].to_numpy(), values, is_leg_end)
            )

    dated_fixes = materialize(
        fixes.select(*POSITION_FIX_COLUMNS, floor_div("pos_time", DAY_S).alias("day")),
        "fixes",
    )
    tracks = dated_fixes.join(
        _assign_chunks(dated_fixes, gap_s, stretch_fixes), ["icao", "day"]
    ).repartition("icao", "stretch")
    return tracks.sortWithinPartitions(*POSITION_KEY).mapInArrow(
        simplify_partition, dated_fixes.drop("day").schema
    )


def _assign_chunks(dated_fixes: DataFrame, gap_s: int, stretch_fixes: int) -> DataFrame:
    """Assign each address and day to a chunk, identified by the chunk's first day in the ``stretch`` column."""
    per_day = dated_fixes.groupBy("icao", "day").agg(
        count("*").alias("fixes"),
        F.min("pos_time").alias("first"),
        F.max("pos_time").alias("last"),
    )
    window_sql = "OVER (PARTITION BY icao ORDER BY day)"
    return (
        per_day.selectExpr(
            "*",
            f"(try_subtract(first, lag(last) {window_sql}) <= {gap_s}) IS NOT TRUE AS begins",
        )
        .selectExpr("*", f"max(if(begins, day, NULL)) {window_sql} AS chain")
        .selectExpr(
            "*",
            "sum(fixes) OVER (PARTITION BY icao, chain ORDER BY day) - fixes AS fixes_before",
        )
        .selectExpr("*", f"fixes_before DIV {stretch_fixes} AS part")
        .selectExpr(
            "icao", "day", "min(day) OVER (PARTITION BY icao, chain, part) AS stretch"
        )
    )


def _rebatch_by_leg(
    batches: Iterator[pa.RecordBatch], gap_s: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted fixes so that no leg spans batches, yielding each batch with a mask of its leg ends."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _FIXES_PER_BATCH:
            rows = pa.concat_batches(buffer)
            is_leg_end = _is_leg_end(rows, gap_s)
            split_index = np.flatnonzero(is_leg_end[:-1]).max(initial=-1) + 1
            if split_index:
                yield rows[:split_index], is_leg_end[:split_index]
            buffer = [rows[split_index:]]
    if buffer:
        rows = pa.concat_batches(buffer)
        yield rows, _is_leg_end(rows, gap_s)


def _is_leg_end(rows: pa.RecordBatch, gap_s: int) -> np.ndarray:
    addresses = rows["icao"]
    times = rows["pos_time"].to_numpy()
    address_changes = pc.not_equal(addresses[:-1], addresses[1:]).to_numpy(
        zero_copy_only=False
    )
    return np.append(
        address_changes
        | (np.diff(rows["stretch"].to_numpy()) != 0)
        | (np.diff(times) > gap_s),
        True,
    )


def simplify_polyline(
    times: np.ndarray, values: np.ndarray, is_leg_end: np.ndarray
) -> np.ndarray:
    """Return the vertex indices of a polyline with the fewest segments that fits each leg with an error of at most 1.

    ``values`` has one row per dimension. Uses breadth-first search over the valid segments (the Imai-Iri
    algorithm). The search runs between consecutive anchors (mandatory vertices), vectorized across all sections.
    """
    is_anchor = (
        is_leg_end | np.append(True, is_leg_end[:-1]) | _is_corner(times, values)
    )
    anchors = np.flatnonzero(is_anchor)
    # Each point's search target is the first anchor after it.
    next_anchor = np.append(anchors, anchors[-1])[np.cumsum(is_anchor)]
    predecessor = np.full(len(times), -1)
    frontier = anchors[~is_leg_end[anchors]]
    while len(frontier):
        discovered = []
        for starts, ends in _iter_valid_segments(times, values, frontier, next_anchor):
            is_unvisited = predecessor[ends] < 0
            predecessor[ends[is_unvisited]] = starts[is_unvisited]
            discovered.append(np.unique(ends[is_unvisited]))
        frontier = np.concatenate(discovered)
        frontier = frontier[
            ~is_anchor[frontier] & (predecessor[next_anchor[frontier]] < 0)
        ]

    # Reconstruct the shortest paths by backtracking from each anchor.
    keep_mask = is_anchor.copy()
    current = predecessor[anchors][predecessor[anchors] >= 0]
    while len(current := current[~keep_mask[current]]):
        keep_mask[current] = True
        current = predecessor[current]
    return np.flatnonzero(keep_mask)


def _is_corner(times: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flag points more than 2 from the line between their neighbours, since no segment fits all three within 1."""
    is_corner = np.zeros(len(times), dtype=bool)
    fraction = (times[1:-1] - times[:-2]) / np.maximum(times[2:] - times[:-2], 1)
    interpolated = values[:, :-2] + (values[:, 2:] - values[:, :-2]) * fraction
    is_corner[1:-1] = (np.abs(values[:, 1:-1] - interpolated) > 2).any(axis=0)
    return is_corner


def _iter_valid_segments(
    times: np.ndarray, values: np.ndarray, starts: np.ndarray, next_anchor: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end indices of all segments from ``starts`` that pass within 1 of every intermediate point.

    Each scanned point narrows the feasible slope range for longer segments. A start is pruned once
    that range is empty or the scan reaches its ``next_anchor``.
    """
    min_slope = np.full((len(values), len(starts), 1), -np.inf)
    max_slope = -min_slope
    offset = 0
    while len(starts):
        stride = max(1, min(offset + 8, _SEGMENTS_PER_STEP // len(starts)))
        start = starts[:, None]
        max_end = next_anchor[starts, None]
        ends = np.minimum(start + offset + np.arange(1, stride + 1), max_end)
        slope_tolerance = 1 / (times[ends] - times[start])
        slope = (
            values.take(ends, axis=1) - values.take(start, axis=1)
        ) * slope_tolerance
        min_slope = np.maximum(
            min_slope, np.maximum.accumulate(slope - slope_tolerance, axis=2)
        )
        max_slope = np.minimum(
            max_slope, np.minimum.accumulate(slope + slope_tolerance, axis=2)
        )
        rows, steps = np.nonzero(
            ((min_slope <= slope) & (slope <= max_slope)).all(axis=0)
        )
        yield starts[rows], ends[rows, steps]

        is_active = (min_slope[..., -1] <= max_slope[..., -1]).all(axis=0) & (
            ends[:, -1] < max_end[:, 0]
        )
        starts = starts[is_active]
        min_slope = min_slope[:, is_active, -1:]
        max_slope = max_slope[:, is_active, -1:]
        offset += stride
