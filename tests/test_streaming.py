"""Tests for streaming output timing and idempotency across restarts and batch retries."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skygap.schemas import (
    AIRPORT_SCHEMA,
    ENCOUNTER_SCHEMA,
    REPORT_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from skygap.session import overridden
from skygap.streaming import detection, meetings, monitors, runner
from skygap.streaming.sources import (
    EVENT_TIME_RANGE_S,
    ParquetInboxSource,
    MinuteFileSource,
)
from tests.builders import (
    BASE_EPOCH_S,
    make_airport,
    make_delivery,
    make_encounter,
    frame,
    to_utc_datetime,
    make_encounter_reports,
    make_trail_point,
    make_report,
    values,
    write_raw_file,
)
from tests.faults import interrupted_after
from tests.metrics import count_rows_read


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feeding(spark, warehouse, tmp_path):
    """Return a factory for functions that deliver rows to a streaming job, restarting the job on each call."""

    def make_feeder(job, schema):
        inbox = ParquetInboxSource(spark, str(tmp_path / "inbox"), schema)

        def feed(*rows, close=False):
            if rows:
                inbox.deliver(frame(spark, schema, rows).coalesce(1))
            if close:
                inbox.close()
            runner.run_available_now(job(inbox, warehouse), warehouse)

        return feed

    return make_feeder


def with_arrival_time(record, offset_s):
    return record | {"arrived_at": to_utc_datetime(BASE_EPOCH_S + offset_s)}


def test_raw_files_are_processed_exactly_once_after_batch_retry(
    spark, warehouse, tmp_path
):
    raw_dir = tmp_path / "raw"
    write_raw_file(raw_dir, BASE_EPOCH_S, make_encounter_reports(1))
    # This synthetic file is deliberately truncated.
    write_raw_file(raw_dir, BASE_EPOCH_S + 60, '{"acList": [')
    writers = detection.encounters_per_file(
        MinuteFileSource(spark, str(raw_dir)),
        warehouse,
        frame(spark, AIRPORT_SCHEMA, []),
    )
    with interrupted_after(warehouse, "encounters"), pytest.raises(
        StreamingQueryException
    ):
        runner.run_available_now(writers, warehouse)
    write_raw_file(raw_dir, BASE_EPOCH_S + 120, make_encounter_reports(2))
    runner.run_available_now(writers, warehouse)
    assert sorted(values(warehouse.read("encounters"), "pos_time")) == [1, 2]
    assert values(warehouse.read("broken_files"), "status") == ["malformed"]


def test_points_are_paired_only_after_watermark_passes(spark, warehouse, feeding):
    feed = feeding(
        partial(
            detection.encounters_across_snapshots,
            airports=frame(spark, AIRPORT_SCHEMA, []),
        ),
        REPORT_SCHEMA,
    )
    report_a, report_b = make_encounter_reports(BASE_EPOCH_S)
    feed(report_a, with_arrival_time(report_b, 600))
    assert warehouse.read("encounters").count() == 0

    preferred_duplicate = make_report(
        "A", make_trail_point(10.0, 20.0, BASE_EPOCH_S), callsign="TWIN"
    )
    late_report = make_report(
        "C",
        make_trail_point(10.002, 20.0, BASE_EPOCH_S)
        + make_trail_point(10.0, 20.0, BASE_EPOCH_S + 1),
    )
    newer_reports = [
        with_arrival_time(record, 1202)
        for record in make_encounter_reports(BASE_EPOCH_S + 1202, "C", "D")
    ]
    with interrupted_after(warehouse, "encounters"), pytest.raises(
        StreamingQueryException
    ):
        feed(
            with_arrival_time(preferred_duplicate, 600),
            with_arrival_time(late_report, 601),
            newer_reports[0],
        )
    feed()
    assert values(warehouse.read("encounters"), "callsign", "icao2") == [("TWIN", "B")]

    feed(newer_reports[1], close=True)
    assert sorted(values(warehouse.read("encounters"), "icao", "icao2")) == [
        ("A", "B"),
        ("C", "D"),
    ]
    assert values(warehouse.read("untimely_points"), "icao", "pos_time") == [
        ("C", BASE_EPOCH_S)
    ]
    assert (
        spark.read.format("statestore")
        .load(warehouse.stream_path("cross_snapshot"))
        .count()
        == 0
    )


def test_finalized_points_are_computed_once_and_not_reread(spark, warehouse, tmp_path):
    trail = [
        value
        for offset_s in range(500)
        for value in make_trail_point(10.0, 20.0, BASE_EPOCH_S + offset_s)
    ]
    inbox = ParquetInboxSource(spark, str(tmp_path / "inbox"), REPORT_SCHEMA)
    inbox.deliver(
        frame(
            spark,
            REPORT_SCHEMA,
            [make_report("A", trail), make_encounter_reports(BASE_EPOCH_S)[1]],
        )
    )
    inbox.close()
    airports_df = frame(spark, AIRPORT_SCHEMA, [make_airport(1, 50.0, 50.0)])
    progress = []
    writer = detection.encounters_across_snapshots(inbox, warehouse, airports_df)[
        "cross_snapshot"
    ]

    def run_query():
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=warehouse.stream_path("cross_snapshot")
        )
        query.awaitTermination()
        progress.extend(query.recentProgress)

    assert count_rows_read(spark, run_query) < 10
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in progress) == 501
    assert values(warehouse.read("encounters"), "icao", "icao2", "pos_time") == [
        ("A", "B", BASE_EPOCH_S)
    ]


def test_duplicate_and_incomplete_records_add_no_encounters(spark, warehouse, feeding):
    feed = feeding(
        partial(
            detection.encounters_across_snapshots,
            airports=frame(spark, AIRPORT_SCHEMA, []),
        ),
        REPORT_SCHEMA,
    )
    # These synthetic records are deliberately invalid.
    missing_icao = make_report(None, make_trail_point(10.002, 20.0, BASE_EPOCH_S))
    missing_time = make_report("C", [10.002, 20.0, None, 5000.0])
    missing_positions = [
        make_report("D", [None, 20.0, BASE_EPOCH_S * 1000.0, 5000.0]),
        make_report("E", make_trail_point(float("nan"), 20.0, BASE_EPOCH_S)),
    ]
    low_altitude_duplicate = make_report(
        "A", make_trail_point(10.0, 20.0, BASE_EPOCH_S + 1, alt=400)
    )
    feed(
        *make_encounter_reports(BASE_EPOCH_S) * 2,
        *make_encounter_reports(BASE_EPOCH_S + 1),
        missing_icao,
        missing_time,
        missing_time,
        *missing_positions,
        make_report("F", None),
    )
    feed(low_altitude_duplicate, make_report("G", []), close=True)
    encounters = values(
        warehouse.read("encounters"), "icao", "icao2", "pos_time", "callsign"
    )
    assert encounters == [("A", "B", BASE_EPOCH_S, None)]
    untimely_df = warehouse.read("untimely_points").orderBy("icao")
    assert values(untimely_df, "icao", "pos_time") == [
        ("C", None),
        ("C", None),
        ("G", 0),
    ]


def test_state_size_stays_bounded_over_many_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        detection,
        "each_batch",
        lambda name, df, _write: {name: df.writeStream.format("noop")},
    )
    inbox = ParquetInboxSource(spark, str(tmp_path / "inbox"), REPORT_SCHEMA)
    state_row_counts = []
    writer = detection.encounters_across_snapshots(
        inbox, warehouse, frame(spark, AIRPORT_SCHEMA, [])
    )["cross_snapshot"]
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with overridden(spark, small_batch_conf):
        query = writer.start(checkpointLocation=warehouse.stream_path("cross_snapshot"))
    try:
        for offset_s in range(0, 30 * 300, 300):
            inbox.deliver(
                frame(
                    spark,
                    REPORT_SCHEMA,
                    [
                        with_arrival_time(
                            make_encounter_reports(BASE_EPOCH_S + offset_s)[0], offset_s
                        )
                    ],
                )
            )
            query.processAllAvailable()
            state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    finally:
        query.stop()
    assert state_row_counts[5:] == [6] * 25


def test_episode_is_emitted_only_after_it_ends(warehouse, feeding):
    feed = feeding(meetings.episodes, ENCOUNTER_SCHEMA)
    feed(make_encounter("A", "B", 0), make_encounter("C", "D", 60))
    assert warehouse.read("episodes").count() == 0
    feed(
        make_encounter("B", "A", 60, 0.1),
        make_encounter("C", "D", 60),
        make_encounter("A", "B", 121),
        make_encounter("A", "B", 130),
    )
    closed_episodes = [("A", "B", 0, 60, 2, 0.1), ("C", "D", 60, 60, 1, 0.5)]
    assert sorted(values(warehouse.read("episodes"))) == closed_episodes
    feed(close=True)
    assert sorted(values(warehouse.read("episodes"))) == sorted(
        [*closed_episodes, ("A", "B", 121, 130, 2, 0.5)]
    )


def test_suppressed_encounters_do_not_extend_alert_cooldown(spark, warehouse, feeding):
    feed = feeding(meetings.alerts, ENCOUNTER_SCHEMA)
    with overridden(spark, runner.ROCKSDB_STATE_SETTINGS):
        feed(
            make_encounter("C", "D", 5),
            *(make_encounter("A", "B", pos_time) for pos_time in (120, 0, 119, 0)),
        )
        feed(
            make_encounter("C", "D", 124),
            *(
                make_encounter("B", "A", pos_time)
                for pos_time in (120, 239, 250, 369, 370)
            ),
        )
    expected = [("A", 0, 1), ("A", 120, 2), ("A", 250, 3), ("A", 370, 4), ("C", 5, 1)]
    assert (
        sorted(values(warehouse.read("alerts"), "icao_a", "pos_time", "alert_no"))
        == expected
    )


def test_episodes_and_alerts_handle_extreme_timestamps(warehouse, feeding):
    (min_time_s, max_time_s), outlier_s = EVENT_TIME_RANGE_S, 5 * 10**12
    spans = [
        (-(2**63), -(2**63)),
        (min_time_s - 30, min_time_s + 30),
        (7, 7),
        (max_time_s - 1, max_time_s + 59),
        (max_time_s + 120, max_time_s + 120),
    ]
    spans += [
        (outlier_s, outlier_s + 60),
        (outlier_s + 121, outlier_s + 121),
        (2**63 - 1, 2**63 - 1),
    ]
    encounters = [
        make_encounter("A", "B", pos_time) for span in spans for pos_time in span
    ]
    feed = feeding(
        lambda *args: meetings.episodes(*args) | meetings.alerts(*args),
        ENCOUNTER_SCHEMA,
    )
    feed(*encounters[:11])
    feed(*encounters[11:], close=True)
    episodes = sorted(
        values(warehouse.read("episodes"), "start_time", "end_time", "seconds")
    )
    assert episodes == [(*span, len(set(span))) for span in spans]
    assert sorted(values(warehouse.read("alerts"), "pos_time")) == [
        start for start, _ in spans
    ]


def test_retried_batch_is_not_double_counted(warehouse, feeding):
    feed = feeding(meetings.closest_approaches, ENCOUNTER_SCHEMA)
    with interrupted_after(warehouse, "pair_summary"), pytest.raises(
        StreamingQueryException
    ):
        feed(make_encounter("A", "B", 9, 0.2), make_encounter("B", "A", 9, 0.3))
    feed(make_encounter("A", "B", 1, 0.4))
    summary = sorted(
        values(warehouse.read("pair_summary"), "icao", "distance", "num_points")
    )
    assert summary == [("A", 0.2, 2), ("B", 0.3, 1)]


def test_late_record_does_not_overwrite_latest_position(warehouse, feeding):
    feed = feeding(monitors.latest_aircraft, REPORT_SCHEMA)
    feed(make_report("A", None, pos_time_ms=5000, lat=2.0))
    feed(
        make_report("A", None, pos_time_ms=1000, lat=1.0, callsign="OLD"),
        make_report("A", None, pos_time_ms=9000, lat=None),
    )
    assert values(
        warehouse.read("latest_aircraft"), "lat", "callsign", "first_time_ms"
    ) == [(2.0, None, 1000)]


def test_window_is_emitted_only_after_it_closes(warehouse, feeding):
    def make_timed_report(icao, minute, delay_s=0):
        return with_arrival_time(
            make_report(
                icao, None, snapshot_ts=to_utc_datetime(BASE_EPOCH_S + minute * 60)
            ),
            minute * 60 + delay_s,
        )

    def read_windows():
        start_minute_expr = f"(unix_seconds(window_start) - {BASE_EPOCH_S}) DIV 60"
        return sorted(
            values(
                warehouse.read("traffic_windows"),
                start_minute_expr,
                "aircraft",
                "aircraft_minutes",
            )
        )

    feed = feeding(monitors.traffic_windows, REPORT_SCHEMA)
    feed(
        make_timed_report("A", 0),
        make_timed_report("A", 0),
        make_timed_report("A", 5),
        make_timed_report("B", 0, 600),
        make_timed_report("late", 0, 601),
        make_timed_report("A", 60),
    )
    assert read_windows() == [(-5, 2, 2), (0, 2, 3), (5, 1, 1)]
    feed(close=True)
    assert read_windows() == [(-5, 2, 2), (0, 2, 3), (5, 1, 1), (55, 1, 1), (60, 1, 1)]
    assert values(warehouse.read("late_records"), "icao") == ["late"]


def test_outage_is_emitted_only_when_late_files_cannot_shorten_it(warehouse, feeding):
    def make_timed_delivery(minute, arrival_minute, content=()):
        return with_arrival_time(
            make_delivery(minute, BASE_EPOCH_S + minute * 60, content),
            arrival_minute * 60,
        )

    def read_outages():
        start_minute_expr = f"(unix_seconds(outage_start) - {BASE_EPOCH_S}) DIV 60"
        return sorted(
            values(warehouse.read("feed_outages"), start_minute_expr, "minutes_lost")
        )

    feed = feeding(monitors.feed_outages, SNAPSHOT_FILE_SCHEMA)
    feed(
        make_timed_delivery(0, 0),
        make_timed_delivery(1, 1, None),
        make_timed_delivery(6, 6),
    )
    assert read_outages() == []
    feed(
        make_timed_delivery(3, 13),
        make_timed_delivery(4, 15),
        make_timed_delivery(60, 60),
    )
    assert read_outages() == [(1, 2), (4, 2)]
    feed(close=True)
    assert read_outages() == [(1, 2), (4, 2), (7, 53)]


def test_long_running_job_stops_all_streams_when_one_fails(spark, warehouse, tmp_path):
    inbox = ParquetInboxSource(spark, str(tmp_path / "inbox"), ENCOUNTER_SCHEMA)
    inbox.deliver(frame(spark, ENCOUNTER_SCHEMA, [make_encounter("A", "B")]))
    streams = {
        "sound": inbox.rows(),
        "failing": inbox.rows().selectExpr("int(raise_error('lost')) AS n"),
    }
    with pytest.raises(StreamingQueryException, match="lost"):
        runner.run_streams(
            {name: df.writeStream.format("noop") for name, df in streams.items()},
            warehouse,
            "1 second",
        )
    assert spark.streams.active == []


@pytest.mark.parametrize("batches", [1, 6])
def test_replay_delivers_every_row_exactly_once_in_order(spark, warehouse, batches):
    pos_times = [i // 3 for i in range(40)] + [5] * 20
    delivered_batches = []

    def record_batch(batch_df, _batch_id):
        delivered_batches.append(sorted(values(batch_df, "pos_time")))

    def job(source, _warehouse):
        return {"noted": source.rows().writeStream.foreachBatch(record_batch)}

    runner.replay(
        job,
        frame(spark, "pos_time bigint", zip(pos_times)),
        warehouse,
        "pos_time",
        batches,
    )
    assert len(delivered_batches) == batches
    assert [pos_time for batch in delivered_batches for pos_time in batch] == sorted(
        pos_times
    )


def test_state_partition_count_grows_at_most_with_sqrt_of_table_size(spark):
    def get_num_partitions(table_bytes):
        return int(
            runner._state_settings(spark, table_bytes)["spark.sql.shuffle.partitions"]
        )

    with overridden(spark, {"spark.sql.shuffle.partitions": "100000"}):
        assert get_num_partitions(1000) == 1
        assert (
            get_num_partitions(2**40)
            > get_num_partitions(2**30)
            >= spark.sparkContext.defaultParallelism
        )
        for size_bytes in (2**23, 2**27, 2**31):
            assert (
                get_num_partitions(16 * size_bytes) ** 2
                <= 16 * get_num_partitions(size_bytes) ** 2
            )
