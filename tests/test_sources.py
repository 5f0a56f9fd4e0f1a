"""Tests for the minute file, airport file and database sources. All data, valid or invalid, is synthetic."""

from datetime import date

import pytest

from skygap.analysis.quality import profile_fields
from skygap.schemas import ENCOUNTER_SCHEMA, SNAPSHOT_FILE_SCHEMA
from skygap.session import overridden
from skygap.sources import snapshots
from skygap.sources.airports import (
    parse_airport_lines,
    read_airport_file,
    read_airport_lines,
)
from skygap.sources.archive import FolderArchive, Portion
from skygap.sources.database import SETTING_PREFIX, Database
from tests.builders import (
    DAY_S,
    BASE_EPOCH_S,
    make_delivery,
    make_encounter,
    frame,
    to_utc_datetime,
    make_encounter_reports,
    make_file_path,
    values,
    write_raw_file,
)
from tests.comparison import assert_same_rows


def test_raw_files_are_read_by_day(spark, tmp_path):
    write_raw_file(tmp_path, BASE_EPOCH_S, make_encounter_reports(BASE_EPOCH_S))
    write_raw_file(tmp_path, BASE_EPOCH_S + 60, '{"acList": [')
    write_raw_file(tmp_path, BASE_EPOCH_S + 120, "")
    write_raw_file(tmp_path, BASE_EPOCH_S + DAY_S, [])
    first_day_df = snapshots.validate_files(
        FolderArchive(spark, str(tmp_path)).read(Portion([date(2017, 1, 1)]))
    )
    assert sorted(values(first_day_df, "file_path", "status", "records")) == [
        (make_file_path(BASE_EPOCH_S), "ok", 2),
        (make_file_path(BASE_EPOCH_S + 60), "malformed", None),
        (make_file_path(BASE_EPOCH_S + 120), "malformed", None),
    ]
    assert (
        len(set(values(snapshots.read_minute_files(spark, str(tmp_path)), "file_id")))
        == 3
    )
    assert FolderArchive(spark, str(tmp_path)).days() == {
        date(2017, 1, 1): 3,
        date(2017, 1, 2): 1,
    }
    with pytest.raises(FileNotFoundError, match="2018-01-01"):
        FolderArchive(spark, str(tmp_path)).read(Portion([date(2018, 1, 1)]))


def test_first_failed_check_determines_file_status(spark):
    cases = [
        ({"file_path": "2017-01-01/2017-01-01-0060Z.json", "body": None}, "bad_name"),
        ({"body": "<html>"}, "malformed"),
        ({"body": '{"acList": [{"Lat": NaN}]}'}, "malformed"),
        ({"body": '{"acList": []}}'}, "malformed"),
        ({"body": '{"acList":[]},{"skygap_end_of_text":true}] junk'}, "malformed"),
        ({"body": '{"acList":[]},{"skygap_end_of_text":0}] junk'}, "malformed"),
        ({"body": '{"acList": null}'}, "no_list"),
        ({"body": '{"acList": "[]"}'}, "no_list"),
        ({"body": '{"acList": {"Icao": "A"}}'}, "no_list"),
        ({"body": '{"data": {"acList": []}}'}, "no_list"),
        ({"body": '{"acList": [7]}'}, "ok"),
    ]
    files_df = frame(
        spark,
        SNAPSHOT_FILE_SCHEMA,
        [
            make_delivery(file_id, BASE_EPOCH_S, []) | overrides
            for file_id, (overrides, _) in enumerate(cases)
        ],
    )
    expected = [status for _, status in cases]
    assert (
        values(snapshots.validate_files(files_df), "status")
        == values(snapshots.parse_files(files_df), "status")
        == expected
    )
    assert values(files_df.filter(snapshots.is_valid_file()), "file_id") == [
        len(cases) - 1
    ]


@pytest.mark.parametrize("neighbour", ["{}", "7", '"text"', "[{}]"])
def test_type_mismatch_does_not_corrupt_other_fields_or_records(spark, neighbour):
    records = [
        '{"Alt": "ground", "Spd": {"x": [1]}, "Icao": "A\\u00e9 ", "Lat": 5, "Long": "NaN", "Cos": [1, null, 2.5]}',
        neighbour,
        '{"Cos": [1, "x", [2], 3], "Alt": 99999999999999999999, "icao": "lower", "Icao": "B", "Spd": 1e2}',
    ]
    files_df = frame(
        spark,
        SNAPSHOT_FILE_SCHEMA,
        [make_delivery(1, BASE_EPOCH_S, f'{{"acList": [{", ".join(records)}]}}')],
    )
    records_df = snapshots.explode_file_records(snapshots.parse_files(files_df))
    assert values(
        records_df, "entry_no", "icao", "alt", "spd", "lat", "lon", "trail"
    ) == [
        (0, "Aé ", None, None, 5.0, None, [1.0, None, 2.5]),
        (1, None, None, None, None, None, None),
        (2, "B", None, 100.0, None, None, None),
    ]


def test_integer_fields_accept_whole_numbers_in_any_notation(spark):
    body = '{"acList": [{"Alt": 1200.0, "PosTime": 1.4832288e12}, 7, {"Alt": 0.5, "PosTime": 9007199254740993}]}'
    records_df = snapshots.explode_file_records(
        snapshots.parse_files(
            frame(spark, SNAPSHOT_FILE_SCHEMA, [make_delivery(1, BASE_EPOCH_S, body)])
        )
    )
    assert values(records_df, "alt", "pos_time_ms") == [
        (1200, BASE_EPOCH_S * 1000),
        (None, None),
        (None, 2**53 + 1),
    ]


def test_string_containing_json_is_not_parsed_as_record(spark):
    body = r'{"acList":["{\"Icao\":\"GHOST\",\"Alt\":5}", "{\u0022Alt\u0022:5}", {"Icao":"B\\\""}]}'
    files_df = frame(
        spark, SNAPSHOT_FILE_SCHEMA, [make_delivery(1, BASE_EPOCH_S, body)]
    )
    records_df = snapshots.explode_file_records(snapshots.parse_files(files_df))
    assert values(records_df, "icao", "alt") == [
        (None, None),
        (None, None),
        ('B\\"', None),
    ]
    assert values(profile_fields(files_df), "field_name", "records") == [("Icao", 1)]


def test_invalid_delivery_does_not_replace_valid_delivery(spark):
    later_arrival = to_utc_datetime(BASE_EPOCH_S + 900)
    deliveries = [
        make_delivery(9, BASE_EPOCH_S, []),
        make_delivery(1, BASE_EPOCH_S, [], arrived_at=later_arrival),
        make_delivery(2, BASE_EPOCH_S, [], arrived_at=later_arrival),
        make_delivery(3, BASE_EPOCH_S, "{", arrived_at=later_arrival),
        make_delivery(4, BASE_EPOCH_S, [], feed_id=2),
    ]
    latest_df = snapshots.get_latest_deliveries(
        snapshots.parse_files(frame(spark, SNAPSHOT_FILE_SCHEMA, deliveries))
    )
    assert sorted(values(latest_df, "file_id")) == [2, 4]


def test_airport_file_is_parsed_line_by_line(spark, tmp_path):
    lines = [
        '{"code": "XAA", "name": "Test Field", "lat": 1, "lon": 2.5, "elevation": -3, "more": []}',
        "",
        '{"lat": 4, "lon": 5, "elevation": 6}',
        '{"code": "XAB", "lat": 91, "lon": 0}',
        '{"code": "XAC", "lat": 0, "lon": "0"}',
    ]
    path = tmp_path / "airports.json"
    path.write_text("\r\n".join(lines) + "\r\n")
    reasons = values(
        parse_airport_lines(read_airport_lines(spark, str(path))), "line_no", "reason"
    )
    assert reasons == [
        (1, None),
        (2, "not_an_object"),
        (3, "bad_code"),
        (4, "bad_lat"),
        (5, "bad_lon"),
    ]
    airports = values(
        read_airport_file(spark, str(path)), "airport_id", "lat", "lon", "elevation"
    )
    assert airports[:2] == [(1, 1.0, 2.5, -3), (3, 4.0, 5.0, 6)]


def test_database_round_trip_preserves_values_and_types(spark):
    first_batch = [
        make_encounter(
            "a ",
            "B",
            callsign="",
            origin="é✈\U0001f6e9" * 20_000,
            spd=0.1 + 0.2,
            alt=2**63 - 1,
        )
    ] * 2
    second_batch = [
        make_encounter("A", "B", BASE_EPOCH_S + day * DAY_S, callsign=None, trak=1e-300)
        for day in range(20)
    ]
    database = Database.in_process(spark)
    for rows in (first_batch, [], second_batch):
        database.append(frame(spark, ENCOUNTER_SCHEMA, rows))
    stored_df = database.read()
    assert stored_df.dtypes == frame(spark, ENCOUNTER_SCHEMA, []).dtypes
    assert sorted(values(stored_df), key=repr) == sorted(
        values(frame(spark, ENCOUNTER_SCHEMA, first_batch + second_batch)), key=repr
    )


def test_task_retry_does_not_duplicate_database_rows(spark, monkeypatch):
    original_insert = Database._insert
    retry_row_counts = [1]

    def insert_with_simulated_retry(self, df, table):
        original_insert(self, df, table)
        if retry_row_counts and not df.isEmpty():
            original_insert(self, df.limit(retry_row_counts.pop()), table)

    monkeypatch.setattr(Database, "_insert", insert_with_simulated_retry)
    encounters_df = frame(
        spark, ENCOUNTER_SCHEMA, [make_encounter("A", "B"), make_encounter("A", "C")]
    )
    database = Database.in_process(spark)
    database.append(encounters_df)
    assert not retry_row_counts
    assert_same_rows(values(database.read()), values(encounters_df))


def test_labelled_append_is_idempotent_and_outlier_timestamp_does_not_skew_read(spark):
    pos_times = [5 * 10**12, *range(BASE_EPOCH_S, BASE_EPOCH_S + DAY_S - 3600, 3600)]
    database = Database.in_process(spark)
    for _ in range(2):
        database.append(
            frame(
                spark,
                ENCOUNTER_SCHEMA,
                [make_encounter("A", "B", pos_time) for pos_time in pos_times],
            ),
            "monday",
        )
    assert sorted(values(database.read(), "spark_partition_id()")) == [
        row_index // 3 for row_index in range(24)
    ]


def test_database_loads_from_settings_and_hides_credentials_in_repr(spark):
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:example://db.example/maps",
        "table": "log",
        "user": "tester",
        "password": "made-up",
    }
    with overridden(
        spark, {SETTING_PREFIX + name: value for name, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert (database.url, database.table) == (settings["url"], "log")
    assert database.properties == {"user": "tester", "password": "made-up"}
    assert "made-up" not in repr(database)
