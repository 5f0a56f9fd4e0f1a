"""Streaming jobs over the encounter log: episodes, alerts and closest approaches."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    least,
    session_window,
    size,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skygap.analysis.pairs import summarize_pairs
from skygap.functions.ordering import unordered_pair
from skygap.rules import EPISODE_GAP_S
from skygap.schemas import TEXT, UNORDERED_PAIR_KEY, WHOLE, struct_of
from skygap.storage.warehouse import Warehouse
from skygap.streaming.sinks import Writers, build_append_writers, build_upsert_writers
from skygap.streaming.sources import EVENT_TIME_RANGE_S, Source, clamped_event_time

ALERT_SCHEMA = struct_of(icao_a=TEXT, icao_b=TEXT, pos_time=WHOLE, alert_no=WHOLE)
ALERT_COOLDOWN_S = 120
_SPAN_TYPE = "struct<start_time: bigint, end_time: bigint, seconds: bigint, min_distance: double>"


def _read_pair_events(source: Source) -> DataFrame:
    """Read the log keyed by unordered pair and watermarked on ``clock``. Rows must arrive in event-time order."""
    events_df = source.rows().select(
        *unordered_pair(), "pos_time", "distance", clamped_event_time().alias("clock")
    )
    return source.watermarked(events_df, "clock", delay_s=1)


def episodes(
    source: Source, warehouse: Warehouse, gap_s: int = EPISODE_GAP_S
) -> Writers:
    """Append each encounter session to ``episodes`` after more than ``gap_s`` of inactivity, and evict its state.

    Rows are first deduplicated by pair and second, so a session receives at most one row per second.
    Out-of-range timestamps share a clamped event time, so they are collected individually and sessionized afterwards.
    """
    # The extra half second lets a gap of exactly gap_s extend the session, while any longer gap closes it.
    session = session_window("clock", f"{gap_s * 1000 + 500} milliseconds")
    in_range = col("pos_time").between(*EVENT_TIME_RANGE_S)
    time = when(in_range, col("pos_time"))
    distance = when(in_range, col("distance"))
    single_second_span = expr("struct(pos_time, pos_time, 1, distance)").cast(
        _SPAN_TYPE
    )
    sessions_df = (
        _read_pair_events(source)
        .groupBy(*UNORDERED_PAIR_KEY, "pos_time", "clock")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*UNORDERED_PAIR_KEY, session)
        .agg(
            struct(F.min(time), F.max(time), count(time), F.min(distance))
            .cast(_SPAN_TYPE)
            .alias("timed"),
            collect_list(when(~in_range, single_second_span)).alias("wild"),
        )
    )
    spans = expr("sort_array(if(timed.seconds > 0, array_append(wild, timed), wild))")
    return build_append_writers(
        sessions_df.select(*UNORDERED_PAIR_KEY, inline(_merge_spans(spans, gap_s))),
        warehouse,
        "episodes",
    )


def _merge_spans(spans: Column, gap_s: int) -> Column:
    """Merge time spans that are at most ``gap_s`` apart. The spans must be sorted in ascending order."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = get(acc, size(acc) - 1)
        merged_span = struct(
            last.start_time,
            span.end_time,
            last.seconds + span.seconds,
            least(last.min_distance, span.min_distance),
        )
        updated_spans = array_append(
            F.slice(acc, 1, size(acc) - 1), merged_span.cast(_SPAN_TYPE)
        )
        within_gap = try_subtract(span.start_time, last.end_time) <= gap_s
        return when(within_gap, updated_spans).otherwise(array_append(acc, span))

    return aggregate(spans, array().cast(f"array<{_SPAN_TYPE}>"), merge_span)


def alerts(
    source: Source, warehouse: Warehouse, pause_s: int = ALERT_COOLDOWN_S
) -> Writers:
    """Append an alert to ``alerts`` on a pair's first encounter, then at most once every ``pause_s`` seconds.

    Each pair's state holds its last alert. Events are deduplicated first, so the state function receives
    at most one timestamp per pair and second.
    """

    def emit_alerts(
        pair_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        timestamps = np.sort(
            np.concatenate([chunk["pos_time"].to_numpy() for chunk in chunks])
        )
        last_time, alert_no = (
            state.get if state.exists else (int(timestamps[0]) - pause_s, 0)
        )
        alert_rows = []
        while last_time + pause_s <= int(timestamps[-1]):
            last_time = int(
                timestamps[np.searchsorted(timestamps, last_time + pause_s)]
            )
            alert_no = alert_no + 1
            alert_rows.append((*pair_key, last_time, alert_no))
        if alert_rows:
            state.update((last_time, alert_no))
            yield pd.DataFrame(alert_rows, columns=ALERT_SCHEMA.names)

    alerts_df = (
        _read_pair_events(source)
        .drop("distance")
        .dropDuplicates()
        .drop("clock")
        .groupBy(*UNORDERED_PAIR_KEY)
        .applyInPandasWithState(
            emit_alerts,
            outputStructType=ALERT_SCHEMA,
            stateStructType=struct_of(pos_time=WHOLE, alert_no=WHOLE),
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return build_append_writers(alerts_df, warehouse, "alerts")


def closest_approaches(source: Source, warehouse: Warehouse) -> Writers:
    """Upsert the pairs updated by each micro-batch into ``pair_summary``. Rows may arrive in any order."""
    return build_upsert_writers(
        summarize_pairs(source.rows()), warehouse, "pair_summary"
    )
