"""Feed monitoring: traffic density, last known positions and outages."""

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    size,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skygap.functions.geo import degree_cell, is_valid_lat_lon
from skygap.functions.numbers import is_finite
from skygap.functions.ordering import ordered_struct
from skygap.functions.times import MINUTE_S, delivery_delay_s
from skygap.rules import LATE_AFTER_S, SETTLED_AFTER_S
from skygap.sources.snapshots import is_valid_file, minute_from_path
from skygap.storage.warehouse import Warehouse
from skygap.streaming.sinks import Writers, build_append_writers, build_upsert_writers
from skygap.streaming.sources import Source

# Columns kept from an aircraft's latest record, in tie-breaking order for records with the same timestamp.
LAST_KNOWN_COLUMNS = ("pos_time_ms", "lat", "lon", "alt", "reg", "callsign")


def _is_on_time() -> Column:
    return F.abs(delivery_delay_s()) <= LATE_AFTER_S


def traffic_windows(
    source: Source,
    warehouse: Warehouse,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> Writers:
    """Append the exact aircraft count per sliding window and one-degree cell to ``traffic_windows``.

    Records must be in arrival order; those that are not on time go to ``late_records``. Each finalized window is
    written once and evicted from state. State is keyed by aircraft, so a busy cell is spread across all tasks.
    """
    records_df = source.rows()
    cell_cols = ("cell_lat", "cell_lon")
    is_eligible = _is_on_time() & col("icao").isNotNull() & is_valid_lat_lon()
    eligible_df = records_df.where(is_eligible).select(
        "icao", "snapshot_ts", *degree_cell()
    )
    windows_df = (
        source.watermarked(eligible_df, "snapshot_ts", SETTLED_AFTER_S)
        .groupBy(window("snapshot_ts", length, slide), *cell_cols, "icao")
        .agg(size(collect_set(unix_micros("snapshot_ts"))).alias("minutes"))
        .groupBy("window", *cell_cols)
        .agg(count("*").alias("aircraft"), F.sum("minutes").alias("aircraft_minutes"))
        .selectExpr(
            "window.start AS window_start", *cell_cols, "aircraft", "aircraft_minutes"
        )
    )
    return {
        **build_append_writers(windows_df, warehouse, "traffic_windows"),
        **build_append_writers(
            records_df.where(~_is_on_time()), warehouse, "late_records"
        ),
    }


def latest_aircraft(source: Source, warehouse: Warehouse) -> Writers:
    """Upsert the latest complete record per ICAO address into ``latest_aircraft``.

    A late record never overwrites a newer one.
    """
    # The bitwise complement reverses the timestamp order without overflowing.
    newest_first = ordered_struct(
        ["~pos_time_ms", *LAST_KNOWN_COLUMNS], nullable={"alt", "reg", "callsign"}
    )
    latest_df = (
        source.rows()
        .where(
            expr("icao IS NOT NULL AND pos_time_ms IS NOT NULL")
            & is_finite("lat", "lon")
        )
        .groupBy("icao")
        .agg(
            F.min(newest_first).alias("newest"),
            F.min("pos_time_ms").alias("first_time_ms"),
        )
        .selectExpr(
            "icao", *(f"newest.{name}" for name in LAST_KNOWN_COLUMNS), "first_time_ms"
        )
    )
    return build_upsert_writers(latest_df, warehouse, "latest_aircraft")


def feed_outages(source: Source, warehouse: Warehouse) -> Writers:
    """Append each run of minutes for which a feed delivered no valid file on time to ``feed_outages``.

    Files must be in arrival order. An outage is written once no on-time file can shorten it. Each feed's
    state holds its last finalized minute and the few covered minutes after it.
    """
    files_df = source.rows().withColumn("snapshot_ts", minute_from_path())
    coverage_df = files_df.where(_is_on_time() & is_valid_file()).select(
        "feed_id", "snapshot_ts"
    )
    outages_df = (
        source.watermarked(coverage_df, "snapshot_ts", SETTLED_AFTER_S)
        .dropDuplicates()
        .withColumn("minute", unix_seconds("snapshot_ts"))
        .groupBy("feed_id")
        .applyInPandasWithState(
            _update_outage_state,
            outputStructType="feed_id bigint, first_lost bigint, next_covered bigint",
            stateStructType="minutes array<bigint>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            "feed_id",
            "timestamp_seconds(first_lost) AS outage_start",
            "timestamp_seconds(next_covered) AS outage_end",
            f"(next_covered - first_lost) DIV {MINUTE_S} AS minutes_lost",
        )
    )
    return build_append_writers(outages_df, warehouse, "feed_outages")


def _update_outage_state(
    feed: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add a feed's newly covered minutes to its state, and emit the gaps between those finalized by the watermark."""
    covered_minutes = set(state.get[0]) if state.exists else set()
    if not state.hasTimedOut:
        for chunk in chunks:
            covered_minutes.update(chunk["minute"].tolist())
    watermark_ms = state.getCurrentWatermarkMs()
    finalized = sorted(
        minute for minute in covered_minutes if minute * 1000 <= watermark_ms
    )
    pending = sorted(covered_minutes.difference(finalized))

    state.update((finalized[-1:] + pending,))
    if pending:
        state.setTimeoutTimestamp(pending[0] * 1000)
    gaps = [
        (*feed, prev + MINUTE_S, curr)
        for prev, curr in pairwise(finalized)
        if curr - prev > MINUTE_S
    ]
    if gaps:
        yield pd.DataFrame(gaps, columns=["feed_id", "first_lost", "next_covered"])
