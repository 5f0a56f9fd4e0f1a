"""Tests for the warehouse output of batch jobs, including reruns and recovery from interruptions."""

from datetime import date

import pytest

from skygap.detection.encounters import detect
from skygap.jobs import corrections, lake, maintenance
from skygap.schemas import (
    AIRPORT_SCHEMA,
    AIRPORT_LINE_SCHEMA,
    ENCOUNTER_SCHEMA,
    REPORT_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
)
from skygap.sources.archive import FolderArchive
from skygap.storage.table import Table
from skygap.storage.warehouse import to_stored_encounters
from tests.builders import (
    DAY_S,
    BASE_EPOCH_S,
    make_airport,
    make_delivery,
    make_encounter,
    frame,
    make_encounter_reports,
    make_trail_point,
    make_report,
    values,
    write_raw_file,
)
from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash, interrupted_before
from tests.metrics import count_rows_read

FIRST, SECOND, THIRD = (date(2017, 1, day) for day in (1, 2, 3))
NOON = BASE_EPOCH_S + DAY_S // 2
# The malformed payloads are synthetic test data.
FILES = [
    make_delivery(1, BASE_EPOCH_S, make_encounter_reports(BASE_EPOCH_S - 5)),
    make_delivery(2, BASE_EPOCH_S + 60, make_encounter_reports(BASE_EPOCH_S - 5)),
    make_delivery(3, BASE_EPOCH_S + 120, '{"acList": ['),
    make_delivery(4, NOON, make_encounter_reports(NOON)),
    make_delivery(
        5,
        BASE_EPOCH_S + DAY_S,
        make_encounter_reports(NOON) + make_encounter_reports(BASE_EPOCH_S + DAY_S),
    ),
    make_delivery(6, BASE_EPOCH_S + 2 * DAY_S, "{}"),
]


@pytest.fixture(scope="module")
def files(spark):
    return frame(spark, SNAPSHOT_FILE_SCHEMA, FILES)


@pytest.fixture(scope="module")
def airports(spark):
    return frame(spark, AIRPORT_SCHEMA, [make_airport(1, 50.0, 50.0, 4000)])


def test_land_day_rerun_overwrites_only_that_day(spark, files, warehouse):
    lake.land_day(files, FIRST, warehouse)
    lake.land_day(files, SECOND, warehouse)
    lake.land_day(files.filter("file_id != 2"), FIRST, warehouse)
    totals = sorted(
        values(
            lake.compute_hourly_totals(warehouse.read("records")),
            "utc_day",
            "utc_hour",
            "records",
        )
    )
    assert totals == [(FIRST, 0, 2), (FIRST, 12, 2), (SECOND, 0, 4)]
    assert spark.read.parquet(warehouse.table_path("records")).count() == 8
    assert any(
        "utc_day=2017-01-01/utc_hour=12/" in file
        for file in warehouse.read("records").inputFiles()
    )


def test_backfill_reruns_only_incomplete_steps(spark, files, airports, warehouse):
    with interrupted_before(warehouse, "encounters_by_run"), pytest.raises(
        SimulatedCrash
    ):
        lake.backfill(files, airports, warehouse)
    landed_files = sorted(warehouse.read("records").inputFiles())
    assert lake.backfill(files, airports, warehouse, first_day=SECOND) == [
        SECOND,
        THIRD,
    ]
    assert lake.backfill(files, airports, warehouse) == [FIRST]
    assert lake.backfill(files, airports, warehouse) == []
    assert sorted(warehouse.read("records").inputFiles()) == landed_files

    updated_files = frame(
        spark,
        SNAPSHOT_FILE_SCHEMA,
        [*FILES, make_delivery(7, BASE_EPOCH_S + 2 * DAY_S, make_encounter_reports(7))],
    )
    assert lake.backfill(updated_files, airports, warehouse) == [THIRD]
    stored = sorted(values(warehouse.read("encounters_by_run"), "run_day", "pos_time"))
    assert stored == sorted(values(warehouse.read("encounters"), "run_day", "pos_time"))
    assert stored == [
        (FIRST, BASE_EPOCH_S - 5),
        (FIRST, NOON),
        (SECOND, NOON),
        (SECOND, BASE_EPOCH_S + DAY_S),
        (THIRD, 7),
    ]


@pytest.fixture(params=["folder", "table"])
def archive(request, spark, files, tmp_path):
    if request.param == "table":
        files.coalesce(1).write.parquet(str(tmp_path / "deliveries"))
        return spark.read.parquet(str(tmp_path / "deliveries"))
    for row in FILES:
        write_raw_file(tmp_path / "raw", row["arrived_at"].timestamp(), row["body"])
    return FolderArchive(spark, str(tmp_path / "raw"))


def test_correction_reads_only_affected_days_and_snapshots(
    spark, airports, warehouse, monkeypatch
):
    next_day_records = [
        record | {"snapshot_ts": FILES[4]["arrived_at"]}
        for record in make_encounter_reports(BASE_EPOCH_S + DAY_S)
    ]
    existing_df = frame(
        spark, REPORT_SCHEMA, [make_encounter_reports(NOON)[0], *next_day_records]
    )
    corrections.detect_and_store_encounters(existing_df, airports, warehouse)
    original_read = Table.read
    original_trail_points = corrections.trail_points
    read_calls = []
    trail_inputs = []

    def spy_trail_points(df, **kwargs):
        trail_inputs.append(df)
        return original_trail_points(df, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda table, days=None: read_calls.append((table.path, days))
            or original_read(table, days),
        )
        patch.setattr(corrections, "trail_points", spy_trail_points)
        corrections.apply_late_records(
            existing_df,
            frame(spark, REPORT_SCHEMA, make_encounter_reports(NOON)[1:]),
            airports,
            warehouse,
        )
    assert [
        days for path, days in read_calls if path == warehouse.table_path("encounters")
    ] == [[str(FIRST)]] * 2
    assert max(df.count() for df in trail_inputs) == 2
    assert sorted(values(warehouse.read("encounters"), "pos_time")) == [
        NOON,
        BASE_EPOCH_S + DAY_S,
    ]


def test_correction_reruns_detection_only_near_late_points(
    spark, airports, warehouse, monkeypatch
):
    def make_noon_report(icao, lat):
        return make_report(icao, [lat, 10.0, NOON * 1000.0, 9000.0])

    def spy_encounters_in_points(points, *args):
        point_counts.append(points.count())
        return original_encounters_in_points(points, *args)

    pairs = [
        make_noon_report(f"{side}{n}", 1 + n / 10 + lat_offset)
        for n in range(200)
        for side, lat_offset in (("S", 0), ("N", 0.002))
    ]
    # "twin" has two points in the same second; the one near a late point is dropped by deduplication.
    existing_df = frame(
        spark,
        REPORT_SCHEMA,
        [
            *pairs,
            make_noon_report("alone", 0.401),
            make_noon_report("twin", 0.398),
            make_noon_report("twin", 0.1),
        ],
    )
    late_df = frame(
        spark,
        REPORT_SCHEMA,
        [
            make_noon_report("N0", 0.399),
            make_noon_report("S1", 60.0),
            make_noon_report("N2", 1.201),
        ],
    )
    corrections.detect_and_store_encounters(existing_df, airports, warehouse)
    original_encounters_in_points = corrections.encounters_in_points
    point_counts = []
    monkeypatch.setattr(corrections, "encounters_in_points", spy_encounters_in_points)
    changes = values(
        corrections.apply_late_records(existing_df, late_df, airports, warehouse),
        "icao",
        "icao2",
        "outcome",
    )
    assert sorted(changes) == [
        ("N0", "alone", "added"),
        ("S0", "N0", "removed"),
        ("S2", "N2", "changed"),
    ]
    assert_same_rows(
        values(warehouse.read("encounters")),
        values(to_stored_encounters(detect(existing_df.union(late_df), airports))),
    )
    assert sum(point_counts) < 40


def test_correction_scans_late_records_once(spark, airports, warehouse, tmp_path):
    existing_report, late_report = make_encounter_reports(NOON)
    existing_df = frame(spark, REPORT_SCHEMA, [existing_report])
    landed_records = [late_report, *(make_report(f"X{n}", []) for n in range(1000))]
    frame(spark, REPORT_SCHEMA, landed_records).coalesce(1).write.parquet(
        str(tmp_path / "landed")
    )
    late_df = spark.read.parquet(str(tmp_path / "landed")).filter("icao = 'B'")
    corrections.detect_and_store_encounters(existing_df, airports, warehouse)
    rows_read = count_rows_read(
        spark,
        lambda: corrections.apply_late_records(
            existing_df, late_df, airports, warehouse
        ),
    )
    assert len(landed_records) <= rows_read < 2 * len(landed_records)
    assert values(warehouse.read("encounters"), "icao", "icao2") == [("A", "B")]


def test_correction_handles_duplicate_and_incomplete_late_records(
    spark, airports, warehouse
):
    existing_df = frame(
        spark,
        REPORT_SCHEMA,
        [
            *make_encounter_reports(1) * 2,
            make_encounter_reports(2)[0],
            *make_encounter_reports(3),
        ],
    )
    # Synthetic records that are intentionally malformed.
    incomplete_records = [
        make_report(None, make_trail_point(10.002, 20.0, 1)),
        make_report("C", None),
        make_report("D", []),
        make_report("E", [10.002, 20.0, None, 5000.0]),
        make_report("A", make_trail_point(float("nan"), 20.0, 3), callsign="PREFERRED"),
    ]
    late_df = frame(
        spark,
        REPORT_SCHEMA,
        [
            *make_encounter_reports(1),
            *[make_encounter_reports(2)[1] | {"snapshot_ts": None}] * 2,
            *incomplete_records,
        ],
    )
    corrections.detect_and_store_encounters(existing_df, airports, warehouse)
    changes = corrections.apply_late_records(existing_df, late_df, airports, warehouse)
    assert sorted(values(changes, "pos_time", "outcome")) == [
        (2, "added"),
        (3, "removed"),
    ]
    assert_same_rows(
        values(warehouse.read("encounters")),
        values(to_stored_encounters(detect(existing_df.union(late_df), airports))),
    )


def test_backfill_rejects_reversed_date_range(files, airports, warehouse):
    with pytest.raises(ValueError, match="after the last"):
        lake.backfill(files, airports, warehouse, SECOND, FIRST)


def test_replace_day_clears_day_without_encounters(spark, airports, warehouse):
    encounters = [
        make_encounter("A", "B", BASE_EPOCH_S + offset_s)
        for offset_s in (-1, 0, DAY_S - 1, DAY_S)
    ]
    warehouse.table("encounters").append(
        to_stored_encounters(frame(spark, ENCOUNTER_SCHEMA, encounters))
    )
    corrections.replace_day(
        frame(spark, REPORT_SCHEMA, make_encounter_reports(BASE_EPOCH_S + DAY_S)),
        airports,
        FIRST,
        warehouse,
    )
    assert sorted(values(warehouse.read("encounters"), "pos_time")) == [
        BASE_EPOCH_S - 1,
        BASE_EPOCH_S + DAY_S,
    ]


def test_upsert_keeps_latest_file_regardless_of_run_order(
    spark, files, airports, warehouse
):
    encounters = frame(
        spark,
        ENCOUNTER_SCHEMA,
        [make_encounter("A", "B", NOON), make_encounter("A", "B", 1)],
    )
    warehouse.log().append(to_stored_encounters(encounters))
    with interrupted_before(warehouse, "encounters"), pytest.raises(SimulatedCrash):
        corrections.upsert_daily_runs(files, airports, [FIRST], warehouse)
    assert values(warehouse.read("encounters"), "file_id") == [None, None]

    corrections.upsert_daily_runs(files, airports, [THIRD, SECOND, FIRST], warehouse)
    merged = sorted(
        values(
            spark.read.parquet(warehouse.table_path("encounters")),
            "pos_time",
            "file_id",
        )
    )
    assert merged == [
        (1, None),
        (BASE_EPOCH_S - 5, 2),
        (NOON, 5),
        (BASE_EPOCH_S + DAY_S, 5),
    ]


def test_applying_late_records_matches_full_recompute(spark, airports, warehouse):
    existing_df = frame(
        spark,
        REPORT_SCHEMA,
        [
            *make_encounter_reports(1),
            *make_encounter_reports(2),
            *make_encounter_reports(3 * DAY_S),
            *make_encounter_reports(5 * DAY_S),
            make_encounter_reports(4)[0],
        ],
    )
    late_records = [
        make_encounter_reports(1)[0],
        make_report("A", make_trail_point(10.0, 20.0, 2), callsign="NAMED"),
        make_report("A", make_trail_point(10.0, 20.0, 3 * DAY_S, alt=400)),
        make_encounter_reports(4)[1],
    ]
    late_records = frame(spark, REPORT_SCHEMA, late_records)
    corrections.detect_and_store_encounters(existing_df, airports, warehouse)
    changes = corrections.apply_late_records(
        existing_df, late_records, airports, warehouse
    )
    assert sorted(values(changes, "pos_time", "outcome")) == [
        (2, "changed"),
        (4, "added"),
        (3 * DAY_S, "removed"),
    ]
    assert_same_rows(
        values(warehouse.read("encounters")),
        values(to_stored_encounters(detect(existing_df.union(late_records), airports))),
    )


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    original_without_repeats = maintenance.without_repeats
    monkeypatch.setattr(
        maintenance,
        "without_repeats",
        lambda df: original_without_repeats(df.distinct()),
    )
    with pytest.raises(RuntimeError, match="read 2 rows but accounts for 1"):
        maintenance.compact(
            frame(spark, ENCOUNTER_SCHEMA, [make_encounter("A", "B")] * 2), warehouse
        )
    assert not warehouse.table("encounters").exists()


def test_interrupted_purge_moves_each_row_exactly_once(spark, airports, warehouse):
    encounters = [
        make_encounter("kept", "B"),
        *[make_encounter("moved", "B", lat=50.0, lon=50.0)] * 2,
    ]
    warehouse.table("encounters").append(
        to_stored_encounters(frame(spark, ENCOUNTER_SCHEMA, encounters))
    )
    with interrupted_before(warehouse, "encounters"), pytest.raises(SimulatedCrash):
        maintenance.purge_airport_traffic(
            warehouse.read("encounters"), airports, warehouse
        )
    for _ in range(2):
        maintenance.purge_airport_traffic(
            warehouse.read("encounters"), airports, warehouse
        )
    assert values(warehouse.read("encounters"), "icao") == ["kept"]
    assert values(warehouse.read("airport_traffic"), "icao") == ["moved", "moved"]


def test_upsert_pair_totals_is_idempotent_per_batch(spark, warehouse):
    batch = frame(spark, ENCOUNTER_SCHEMA, [make_encounter("A", "B")] * 2)
    applied = [
        maintenance.upsert_pair_totals(batch, batch_id, warehouse)
        for batch_id in ("monday", "tuesday", "monday")
    ]
    assert applied == [True, True, False]
    totals = values(
        warehouse.read("pair_totals"), "num_points", "first_batch", "last_batch"
    )
    assert totals == [(4, "monday", "tuesday")]


def test_invalid_airport_lines_are_quarantined_with_reason(spark, airports, warehouse):
    lines = [
        (1, '{"code": "X1", "lat": 1, "lon": 2}'),
        (2, '{"code": "X1", "lat": 100, "lon": 2}'),
    ]
    maintenance.upsert_airports(
        frame(spark, AIRPORT_LINE_SCHEMA, lines), airports, warehouse
    )
    merged = values(
        warehouse.read("airports"), "airport_id", "lat", "elevation", "outcome"
    )
    assert merged == [(1, 1.0, None, "updated")]
    assert values(warehouse.read("invalid_airport_lines"), "line_no", "reason") == [
        (2, "bad_lat")
    ]
