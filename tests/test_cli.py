"""End-to-end CLI tests, from synthetic raw files to map query results."""

import json
from datetime import date

import pytest

from skygap.cli import main
from skygap.session import overridden
from skygap.sources.database import SETTING_PREFIX, Database
from tests.builders import (
    DAY_S,
    BASE_EPOCH_S,
    make_encounter_reports,
    values,
    write_raw_file,
)

LAST_SECOND = BASE_EPOCH_S + DAY_S - 1


@pytest.fixture
def job(spark, warehouse, tmp_path):
    """Return CLI options for a job over three raw files, two of which cover the same second."""
    for snapshot_time, pos_time in [
        (BASE_EPOCH_S, BASE_EPOCH_S),
        (BASE_EPOCH_S + 60, BASE_EPOCH_S),
        (BASE_EPOCH_S + DAY_S, LAST_SECOND),
    ]:
        write_raw_file(
            tmp_path / "raw", snapshot_time, make_encounter_reports(pos_time)
        )
    (tmp_path / "airports.json").write_text(
        '{"code": "XAA", "lat": 50, "lon": 50, "elevation": 0}\n'
    )
    return [
        f"--snapshots={tmp_path}/raw",
        f"--airports={tmp_path}/airports.json",
        f"--warehouse={warehouse.root}",
    ]


@pytest.mark.parametrize("day", [[], ["2017-02-30"], ["1/1/17"]])
def test_daily_rejects_missing_or_invalid_day(job, tmp_path, capsys, day):
    with pytest.raises(SystemExit):
        main(["daily", *day, *job])
    assert (day or ["required: day"])[0] in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


def test_daily_rejects_day_without_input_directory(job, tmp_path):
    with pytest.raises(SystemExit, match="no files for 2019-01-01"):
        main(["daily", "2019-01-01", *job])
    assert not (tmp_path / "warehouse").exists()


def test_daily_output_supports_all_map_queries(job, tmp_path, capsys):
    main(["daily", "2017-01-01", *job])
    main(
        [
            "near",
            "10",
            "20",
            "2017-1-1",
            job[-1],
            "--shape=report",
            "--format=json",
            f"--out={tmp_path}/report",
        ]
    )
    (row,) = [
        json.loads(line)
        for part_file in tmp_path.glob("report/*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert (row["position_text"], row["distance_m"], row["num_points"]) == (
        "10.0000, 20.0000",
        111,
        2,
    )

    expected_counts = {
        "worldwide": 1,
        "high-altitude": 0,
        "history B A --both-orders": 2,
        "lookup r-a --forgiving": 2,
    }
    for query, expected_count in expected_counts.items():
        capsys.readouterr()
        main([*query.split(), job[-1], "--shape=markers"])
        assert capsys.readouterr().out.count("blue") == expected_count


@pytest.mark.parametrize(
    ("commands", "points"),
    [
        (["backfill"], 2),
        (["resume 2017-01-01"], 2),
        (["merge 2017-01-01"], 1),
        (["daily 2017-01-01", "compact"], 1),
        (["stream minute-files"], 3),
    ],
)
def test_near_query_reads_output_of_each_job(spark, job, tmp_path, commands, points):
    for command in commands:
        main([*command.split(), *(job[-1:] if command == "compact" else job)])
    main(["near", "10", "20", "2017-1-1", job[-1], f"--out={tmp_path}/view"])
    assert values(
        spark.read.parquet(f"{tmp_path}/view"), "icao", "icao2", "num_points"
    ) == [("A", "B", points)]


def test_replace_day_reads_files_from_all_days(job, warehouse, tmp_path):
    write_raw_file(
        tmp_path / "raw",
        BASE_EPOCH_S + 40 * DAY_S,
        make_encounter_reports(BASE_EPOCH_S + 7),
    )
    main(["replace-day", "2017-01-01", *job])
    assert sorted(values(warehouse.read("encounters"), "pos_time")) == [
        BASE_EPOCH_S,
        BASE_EPOCH_S + 7,
        LAST_SECOND,
    ]


def test_maintenance_commands_compact_and_purge_encounter_log(
    job, warehouse, tmp_path, capsys
):
    main(["replace-day", "2017-01-01", *job])
    main(["compact", job[-1]])
    assert sorted(values(warehouse.read("encounters"), "pos_time")) == [
        BASE_EPOCH_S,
        LAST_SECOND,
    ]

    (tmp_path / "changes.json").write_text(
        '{"code": "XAA", "lat": 10, "lon": 20, "elevation": 3000}'
    )
    main(["refresh-airports", f"{tmp_path}/changes.json", *job[1:]])
    main(["purge", job[-1]])
    assert (
        warehouse.read("encounters").count(),
        warehouse.read("airport_traffic").count(),
    ) == (0, 2)
    capsys.readouterr()
    main(["unused-paths", job[-1]])
    assert "_changes/encounters/done/purge-1/replaced" in capsys.readouterr().out


def test_backfill_applies_date_and_threshold_options(job, warehouse):
    main(["backfill", "--first-day=2017-01-02", "--horizontal-km=0.1", *job])
    assert set(values(warehouse.read("records"), "utc_day")) == {date(2017, 1, 2)}
    assert warehouse.read("encounters_by_run").count() == 0


def test_stream_processes_each_raw_file_once(job, capsys):
    main(["stream", "minute-files", *job])
    main(["repack", "encounters", job[-1]])
    main(["stream", "minute-files", *job])
    main(["table", "encounters", job[-1]])
    assert capsys.readouterr().out.count("R-A") == 3


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("daily 2017-01-02", 1),
        ("resume 2017-01-02", 1),
        ("backfill", 2),
        ("stream minute-files", 3),
    ],
)
def test_database_option_writes_and_queries_encounters(
    spark, job, capsys, command, rows
):
    database = Database.in_process(spark)
    settings = {
        SETTING_PREFIX + name: value
        for name, value in {"url": database.url, **database.properties}.items()
    }
    with overridden(spark, settings):
        main([*command.split(), "--database", *job])
        main(["history", "A", "B", "--database"])
    output = capsys.readouterr().out
    assert str(LAST_SECOND) in output and output.count("R-A") == rows


def test_plan_runs_by_name(spark, small_dir, capsys):
    main(["plan", "pair_history", small_dir, "--show=1"])
    assert "F00A02" in capsys.readouterr().out
