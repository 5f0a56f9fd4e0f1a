"""Skew-resistant time series operators: lag, as-of join and sessionization.

A window partitioned only by key would sort all rows of a busy aircraft or pair in one task. These
operators split time into blocks, process each key's blocks in parallel, and exchange only boundary
rows between blocks. Timestamps are whole seconds in ``pos_time``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    last,
    lead,
    sequence,
    struct,
    try_subtract,
    when,
)

from skygap.functions.numbers import floor_div
from skygap.functions.times import HOUR_S

# Block index column and default block duration in seconds.
BLOCK, BLOCK_S = "_block", 4 * HOUR_S

# An aggregate function that can also merge its own partial results, such as F.min, F.max or F.sum.
Merge = Callable[[str], Column]


def explode_to_overlapping_blocks(
    df: DataFrame, overlap_s: int, block_s: int = BLOCK_S
) -> DataFrame:
    """Assign each row to its own ``BLOCK`` and replicate it to blocks starting at most ``overlap_s`` after it."""
    blocks = sequence(
        floor_div("pos_time", block_s), floor_div(f"pos_time + {overlap_s}", block_s)
    )
    return df.withColumn(BLOCK, explode(blocks))


def is_in_own_block(block_s: int = BLOCK_S) -> Column:
    """Check whether a row from ``explode_to_overlapping_blocks`` is the original rather than a copy."""
    return col(BLOCK) == floor_div("pos_time", block_s)


def filter_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    condition: Column,
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Filter by a ``condition`` that can reference the key's previous row, with unbounded lookback.

    ``df`` must be unique per key and second. The ``previous`` struct, available in the condition and the result,
    holds the previous row's ``pos_time`` and ``columns``. Each key's first row is always dropped. Only
    matching rows and the first and last row of each block are shuffled a second time.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("pos_time")
    previous_row = lag(struct("pos_time", *columns)).over(block_window)
    is_boundary = (
        lag(BLOCK).over(block_window).isNull() | lead(BLOCK).over(block_window).isNull()
    )
    return (
        df.withColumn(BLOCK, floor_div("pos_time", block_s))
        .withColumns({"previous": previous_row, "_is_edge": is_boundary})
        .filter(col("_is_edge") | condition)
        # Put a key's boundary rows in one partition so each block's first row follows the previous block's last.
        .withColumn(BLOCK, expr(f"if(_is_edge, NULL, {BLOCK})"))
        .withColumn("previous", coalesce("previous", previous_row))
        .filter(col("previous").isNotNull() & condition)
        .drop(BLOCK, "_is_edge")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lookback_s: int,
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Add ``previous``: ``pos_time`` and ``columns`` of the key's previous row, if within ``lookback_s``.

    ``df`` should have few rows per key and second. All rows are retained, using a single shuffle. The result
    includes ``BLOCK`` so that ``sessionize`` can reuse the partitioning without another shuffle.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("pos_time")
    return (
        explode_to_overlapping_blocks(df, lookback_s, block_s)
        .withColumn("previous", lag(struct("pos_time", *columns)).over(block_window))
        .filter(is_in_own_block(block_s))
        .withColumn("previous", _null_if_stale("previous", lookback_s))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback_s: int,
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Add a ``latest`` struct to each probe with the key's most recent event at most ``lookback_s`` earlier.

    Events at the probe's own timestamp are included. ``events`` must be unique per key and second. The inputs
    are unioned and sorted by time, so cost scales with the sum of their sizes rather than the product.
    """
    event = struct(*(name for name in events.columns if name not in keys)).alias(
        "_event"
    )
    event_blocks = explode_to_overlapping_blocks(
        events.select(*keys, "pos_time", event), lookback_s, block_s
    )
    probe_blocks = probes.withColumn(BLOCK, floor_div("pos_time", block_s))
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy("pos_time", col("_event").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probe_blocks.unionByName(event_blocks, allowMissingColumns=True)
        .withColumn("latest", last("_event", ignorenulls=True).over(running_window))
        .filter("_event IS NULL")
        .select(*probes.columns, _null_if_stale("latest", lookback_s).alias("latest"))
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    gap_s: int,
    aggregations: Mapping[str, Merge],
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Return one row per key and session, starting a new session after any gap longer than ``gap_s``.

    ``df`` should have few rows per key and second. The result has ``keys``, ``start_time``, ``end_time`` and
    the columns in ``aggregations``, each reduced by its function. Sessions are first built within blocks; only
    those near a block boundary, at most two per block, are then merged per key.
    """
    if BLOCK not in df.columns:
        df = df.withColumn(BLOCK, floor_div("pos_time", block_s))
    spans = df.selectExpr(
        *keys, BLOCK, "pos_time AS start_time", "pos_time AS end_time", *aggregations
    )
    partial_sessions = _merge_adjacent_spans(spans, keys, gap_s, aggregations)
    is_interior = f"pmod(start_time, {block_s}) >= {gap_s} AND pmod(end_time, {block_s}) < {block_s - gap_s}"
    regrouped_sessions = partial_sessions.withColumn(
        BLOCK, expr(f"if({is_interior}, {BLOCK}, NULL)")
    )
    return _merge_adjacent_spans(regrouped_sessions, keys, gap_s, aggregations).drop(
        BLOCK
    )


def _merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: int, aggregations: Mapping[str, Merge]
) -> DataFrame:
    """Merge the disjoint spans of each key and ``BLOCK`` that are at most ``gap_s`` apart."""
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("start_time")
    is_same_session = (
        try_subtract("start_time", lag("end_time").over(block_window)) <= gap_s
    )
    return (
        spans.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn(
            "_run",
            F.sum("_opens").over(
                block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy(*keys, BLOCK, "_run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
        .drop("_run")
    )


def _null_if_stale(struct_col: str, lookback_s: int) -> Column:
    return expr(
        f"if(pos_time - {struct_col}.pos_time <= {lookback_s}, {struct_col}, NULL)"
    )
