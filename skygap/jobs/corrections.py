"""Update stored encounters: replace a day, upsert daily runs, or apply late-arriving records.

Each job rewrites only the affected day partitions, and a failed job leaves the table unchanged.
"""

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from skygap.detection.encounters import detect, encounters_in_points
from skygap.detection.positions import trail_points
from skygap.functions.numbers import floor_div
from skygap.functions.times import HOUR_S, day_bounds, parse_day
from skygap.jobs.intake import opened_days
from skygap.operators.columns import with_columns_no_pushdown
from skygap.operators.grid import TOLERANCE_FACTOR
from skygap.operators.lookup import lookup_join
from skygap.operators.ranking import first_per_group
from skygap.operators.sieve import Sieve
from skygap.rules import DEFAULT_RULES, Rules
from skygap.schemas import ENCOUNTER_SCHEMA, ENCOUNTER_KEY, POSITION_KEY
from skygap.sources.snapshots import explode_file_records, day_from_path
from skygap.storage.folders import Scratch, checkpoint, materialize
from skygap.storage.table import Table
from skygap.storage.warehouse import (
    Warehouse,
    to_stored_encounters,
    collect_day_partitions,
)

# Deduplication order per pair and second: latest file first, rows without a source file last.
_LATEST_FILE_FIRST = ("arrived_at DESC NULLS LAST", "file_id DESC NULLS LAST")
# Grid cell width for the neighbour search around late points, as a multiple of ``rules.box_deg``.
_CELL_WIDTH_IN_BOXES = 4


def replace_day(
    records: DataFrame,
    airports: DataFrame,
    day: date | str,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Recompute one day's encounters and overwrite that day's partition of ``encounters``.

    ``records`` should cover all files, because trails can cross midnight and clocks can be skewed.
    """
    day = parse_day(day)
    points = trail_points(records).filter(col("pos_time").between(*day_bounds(day)))
    warehouse.log().replace_partitions(
        to_stored_encounters(encounters_in_points(points, airports, rules)), [day]
    )


def upsert_daily_runs(
    files: DataFrame,
    airports: DataFrame,
    days: Sequence[date | str],
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run detection for each of ``days`` and upsert the results sequentially into ``encounters``.

    Each affected day partition is deduplicated by pair and second. The upsert is idempotent and independent of
    the order of ``days``.
    """
    days, table = [parse_day(day) for day in days], warehouse.log()
    if not days:
        return
    with Scratch(files.sparkSession, "merge") as scratch:
        staging_table = Table(
            files.sparkSession, str(scratch.folder / "runs"), ["run_day"]
        )
        with opened_days(files, warehouse, *days) as opened_files:
            records = explode_file_records(
                opened_files, "arrived_at", day_from_path().alias("run_day")
            )
            staging_table.append(
                detect(records, airports, ["file_id", "arrived_at", "run_day"], rules)
            )
        for day in days:
            updates = to_stored_encounters(staging_table.read([day]).drop("run_day"))
            affected_days = collect_day_partitions(updates)
            merged = first_per_group(
                table.read(affected_days).union(updates),
                ENCOUNTER_KEY,
                _LATEST_FILE_FIRST,
            )
            table.replace_partitions(merged, affected_days)


def detect_and_store_encounters(
    records: DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite the log with the encounters in ``records``, and index the hours that snapshots cover in ``trail_hours``."""
    warehouse.table("trail_hours").replace(_build_trail_hour_index(records))
    warehouse.log().replace(
        to_stored_encounters(detect(records, airports, rules=rules))
    )


def apply_late_records(
    existing_records: DataFrame,
    late_records: DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the encounter log with late-arriving records.

    The log must have been built from ``existing_records`` by ``detect_and_store_encounters`` and any earlier corrections.

    A late point can only affect encounters with the same ICAO address and second, so detection is rerun only for
    that aircraft and its neighbours in that second. Reads are limited to the affected day partitions and to the
    existing snapshots whose trails overlap the affected hours.

    Returns:
        One row per pair and second that was ``added``, ``removed`` or ``changed``, with the old and new distances.
    """
    table = warehouse.log()
    trail_hour_index = warehouse.table("trail_hours")
    # Materialize the late records: they are few, but selecting them takes a full scan and four steps below reuse them.
    late_records = materialize(late_records, "late-records")
    late_points = materialize(
        trail_points(late_records)
        .select(*POSITION_KEY, "lat", "lon")
        .dropna(subset="pos_time"),
        "late-places",
    )
    late_seconds = materialize(
        late_points.select("pos_time").distinct(), "late-seconds"
    )
    index_matches = trail_hour_index.read().join(
        late_seconds.select(floor_div("pos_time", HOUR_S).alias("hour")),
        "hour",
        "left_semi",
    )
    candidate_records = existing_records.filter(
        _hour_filter_sql(
            sorted(
                hour
                for (hour,) in index_matches.select("snapshot_hour")
                .distinct()
                .collect()
            )
        )
    )
    points = trail_points(candidate_records.unionByName(late_records))
    stored_encounters = table.read(collect_day_partitions(late_seconds))
    key_filter = _build_affected_key_filter(
        late_points, points, stored_encounters, rules
    )
    candidate_encounters = key_filter.passing(
        key_filter.passing(stored_encounters, ["icao", "pos_time"]),
        ["icao2", "pos_time"],
    )
    # Avoid semi joins: Spark would push them below the key filter and shuffle the rows it is meant to drop.
    points = lookup_join(
        key_filter.passing(points, ["icao", "pos_time"]), late_seconds, ["pos_time"]
    )
    old_encounters = lookup_join(candidate_encounters, late_seconds, ["pos_time"])
    changes = checkpoint(
        _diff_encounters(old_encounters, encounters_in_points(points, airports, rules))
    )

    affected_days = collect_day_partitions(changes)
    unchanged = table.read(affected_days).join(
        changes, list(ENCOUNTER_KEY), "left_anti"
    )
    trail_hour_index.append(_build_trail_hour_index(late_records))
    table.replace_partitions(
        to_stored_encounters(
            changes.filter("new IS NOT NULL").select("new.*")
        ).unionByName(unchanged),
        affected_days,
    )
    return changes.selectExpr(
        *ENCOUNTER_KEY,
        "outcome",
        "old.distance AS old_distance",
        "new.distance AS new_distance",
    )


def _build_affected_key_filter(
    late_points: DataFrame,
    points: DataFrame,
    stored_encounters: DataFrame,
    rules: Rules,
) -> Sieve:
    """Build a filter on the (address, second) keys of late points, their stored encounter partners and nearby points.

    These keys cover both aircraft of every encounter that can change. False positives are harmless: all points
    for such a key pass the filter, so its recomputed encounters match the stored ones.
    """
    late_count = late_points.count()
    margin_deg = rules.box_deg * TOLERANCE_FACTOR
    cell_width_deg = rules.box_deg * _CELL_WIDTH_IN_BOXES
    cells = late_points
    for axis in ("lat", "lon"):
        cell_range_sql = f"sequence(floor(({axis} - {margin_deg}D) / {cell_width_deg}D), floor(({axis} + {margin_deg}D) / {cell_width_deg}D))"
        cells = cells.withColumn(axis, explode(expr(cell_range_sql)))
    cell_filter = Sieve.of(cells.select("pos_time", "lat", "lon"), 2 * late_count)
    nearby_points = cell_filter.passing(
        points,
        [
            "pos_time",
            f"floor(lat / {cell_width_deg}D)",
            f"floor(lon / {cell_width_deg}D)",
        ],
    )
    directed_pairs = stored_encounters.selectExpr(
        "pos_time", "stack(2, icao, icao2, icao2, icao) AS (icao, partner)"
    )
    partners = lookup_join(
        directed_pairs, late_points, POSITION_KEY, "left_semi"
    ).select("partner", "pos_time")
    return Sieve.of(
        late_points.select("icao", "pos_time")
        .union(nearby_points.select("icao", "pos_time"))
        .union(partners),
        2 * late_count,
    )


def _build_trail_hour_index(records: DataFrame) -> DataFrame:
    snapshot_hour = floor_div("unix_seconds(snapshot_ts)", HOUR_S).alias(
        "snapshot_hour"
    )
    points = trail_points(records, keep=["snapshot_ts"])
    return points.select(
        floor_div("pos_time", HOUR_S).alias("hour"), snapshot_hour
    ).distinct()


def _hour_filter_sql(hours: list[int]) -> str:
    """Build a SQL predicate matching ``snapshot_ts`` to ``hours`` (sorted ascending), using ranges to allow pushdown."""
    ranges = []
    for _, consecutive_hours in groupby(
        enumerate(hours), lambda indexed_hour: indexed_hour[1] - indexed_hour[0]
    ):
        hour_starts = [hour * HOUR_S for _, hour in consecutive_hours]
        start, end = (
            f"timestamp_seconds({epoch_s})"
            for epoch_s in (hour_starts[0], hour_starts[-1] + HOUR_S)
        )
        ranges.append(f"snapshot_ts >= {start} AND snapshot_ts < {end}")
    return " OR ".join(ranges) or "false"


def _diff_encounters(old_encounters: DataFrame, new_encounters: DataFrame) -> DataFrame:
    """Return the encounter keys whose rows differ, with the full ``old`` and ``new`` rows and the ``outcome``."""
    row_sql = f"struct({', '.join(ENCOUNTER_SCHEMA.names)})"
    old = old_encounters.selectExpr(*ENCOUNTER_KEY, f"{row_sql} AS old")
    new = new_encounters.selectExpr(*ENCOUNTER_KEY, f"{row_sql} AS new")
    outcome_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old != new THEN 'changed' END"
    return with_columns_no_pushdown(
        old.join(new, list(ENCOUNTER_KEY), "full"), outcome=outcome_sql
    ).filter("outcome IS NOT NULL")
