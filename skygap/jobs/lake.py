"""Ingest delivered JSON files into the data lake as typed records, and detect each day's encounters from them."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from skygap.detection.encounters import detect
from skygap.functions.numbers import total
from skygap.functions.times import parse_day, utc_day, utc_hour
from skygap.jobs.intake import opened_days
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import DAY, ENCOUNTER_SCHEMA, ENCOUNTER_KEY, struct_of
from skygap.sources.archive import Archive, Portion
from skygap.sources.database import Database
from skygap.sources.snapshots import explode_file_records, get_latest_deliveries
from skygap.storage.warehouse import (
    ProgressMarkers,
    Warehouse,
    to_stored_encounters,
    collect_day_partitions,
)

log = logging.getLogger(__name__)


def land_day(files: DataFrame, day: date | str, warehouse: Warehouse) -> None:
    """Overwrite one day's partition of ``records`` from that day's files, leaving other days unchanged.

    If a feed delivered several valid files with the same name, only the latest is used.
    """
    _land_days(files, [parse_day(day)], warehouse)


def _land_days(files: DataFrame, days: Sequence[date], warehouse: Warehouse) -> None:
    snapshot_time_sql = "unix_seconds(snapshot_ts)"
    with opened_days(files, warehouse, *days) as opened_files:
        records = explode_file_records(
            get_latest_deliveries(opened_files),
            "feed_id",
            "arrived_at",
            utc_day(snapshot_time_sql),
            utc_hour(snapshot_time_sql),
        )
        warehouse.table("records").replace_partitions(records, days)


def compute_hourly_totals(records: DataFrame) -> DataFrame:
    """Count files, records, distinct aircraft and trail array elements per UTC hour."""
    return records.groupBy("utc_day", "utc_hour").agg(
        count_distinct("file_id").alias("files"),
        count("*").alias("records"),
        count_distinct("icao").alias("aircraft"),
        total("array_size(trail)").alias("trail_numbers"),
    )


def backfill(
    files: Archive | DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    days_per_batch: int = 7,
    database: Database | None = None,
) -> list[date]:
    """Ingest each delivered day in the range, detect encounters across all its files, and publish them for the map.

    Encounters are staged in ``encounters_by_run`` and then replace that run day's previous rows in the log.
    Each completed stage writes a progress marker with the day's delivery count, so a later run reprocesses
    a day only if more files have arrived for it. Days are batched ``days_per_batch`` to a Spark job, but each
    day's records are processed independently.

    Args:
        database: Optional sink that also receives the encounters not previously published for the run day.

    Returns:
        The days completed by this run.
    """
    start_date = date.min if first_day is None else parse_day(first_day)
    end_date = date.max if last_day is None else parse_day(last_day)
    if start_date > end_date:
        raise ValueError(
            f"the first day, {start_date}, lies after the last, {end_date}"
        )
    archive = Archive.of(files)
    progress = warehouse.progress("backfill")
    delivery_counts = archive.days(start_date, end_date)
    records_table = warehouse.table("records")
    staging_table = warehouse.table("encounters_by_run")
    staging_table.create_if_absent(
        StructType([*struct_of(run_day=DAY), *ENCOUNTER_SCHEMA])
    )

    def build_marker_name(day: date, stage: str) -> str:
        return f"{day}-{delivery_counts[day]}-files-{stage}"

    def get_pending_batches(stage: str) -> list[list[date]]:
        days = [
            day
            for day in delivery_counts
            if not progress.has(build_marker_name(day, stage))
        ]
        return [
            days[start : start + days_per_batch]
            for start in range(0, len(days), days_per_batch)
        ]

    def mark_complete(stage: str, days: Sequence[date]) -> None:
        for day in days:
            progress.add(build_marker_name(day, stage))
        log.info("%s: %s", stage, ", ".join(map(str, days)))

    ingest_batches = get_pending_batches("landed")
    for batch_files, days in zip(
        archive.read_each([Portion(days) for days in ingest_batches]), ingest_batches
    ):
        _land_days(batch_files, days, warehouse)
        mark_complete("landed", days)
    for days in get_pending_batches("detected"):
        records = records_table.read(days).withColumnRenamed("utc_day", "run_day")
        staging_table.replace_partitions(
            detect(records, airports, ["run_day"], rules), days
        )
        mark_complete("detected", days)
    publish_batches = get_pending_batches("logged")
    for days in publish_batches:
        _publish_encounters(
            {day: build_marker_name(day, "logged") for day in days},
            warehouse,
            progress,
            database,
        )
        mark_complete("logged", days)
    return [day for days in publish_batches for day in days]


def _publish_encounters(
    labels: dict[date, str],
    warehouse: Warehouse,
    progress: ProgressMarkers,
    database: Database | None,
) -> None:
    """Replace the log's rows for the given run days with their staged encounters."""
    log_table = warehouse.log()
    run_days = list(labels)
    staged_encounters = to_stored_encounters(
        warehouse.table("encounters_by_run").read(run_days)
    )
    is_in_run_days = col("run_day").isin(run_days).eqNullSafe(True)
    # Clock skew can put rows in any day partition. Scan the full log only if publishing was already started for a run day.
    previous_encounters = log_table.read(
        None if any(progress.has(f"{day}-begun") for day in run_days) else ()
    ).filter(is_in_run_days)
    for day, label in labels.items():
        progress.add(f"{day}-begun")
        if database:
            new_encounters = staged_encounters.filter(col("run_day") == day).join(
                previous_encounters, ["run_day", *ENCOUNTER_KEY], "left_anti"
            )
            database.append(
                new_encounters.select(*ENCOUNTER_SCHEMA.names),
                f"{warehouse.root} {label}",
            )
    affected_days = collect_day_partitions(staged_encounters.union(previous_encounters))
    log_table.replace_partitions(
        staged_encounters.union(log_table.read(affected_days).filter(~is_in_run_days)),
        affected_days,
    )
