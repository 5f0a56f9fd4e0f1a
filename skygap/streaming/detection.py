"""Detect encounters in streams of files and records, and append them to the encounter log read by the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from skygap.detection.encounters import detect_encounters_from_positions
from skygap.detection.positions import POINT_DEDUP_ORDER, filter_airborne, trail_points
from skygap.functions.ordering import ordered_struct
from skygap.jobs.daily import store_once
from skygap.rules import LATE_AFTER_S, SETTLED_AFTER_S, DEFAULT_RULES, Rules
from skygap.schemas import POSITION_SCHEMA, POSITION_KEY
from skygap.sources.database import Database
from skygap.storage.folders import Scratch
from skygap.storage.warehouse import Warehouse, to_stored_encounters
from skygap.streaming.sinks import Writers, build_append_writers, each_batch
from skygap.streaming.sources import Source, clamped_event_time


def encounters_per_file(
    source: Source,
    warehouse: Warehouse,
    airports: DataFrame,
    rules: Rules = DEFAULT_RULES,
    database: Database | None = None,
) -> Writers:
    """Append the encounters in each incoming minute file to the log and the database, and quarantine invalid files.

    Files are processed independently, so the query is stateless and never drops a file as late.
    """

    def write_batch(files_df: DataFrame, label: str) -> None:
        store_once(files_df, airports, label, warehouse, rules, database)

    return each_batch("minute_files", source.rows(), write_batch)


def encounters_across_snapshots(
    source: Source,
    warehouse: Warehouse,
    airports: DataFrame,
    rules: Rules = DEFAULT_RULES,
    database: Database | None = None,
) -> Writers:
    """Append one encounter per pair and second to the log and the database. Records must be in arrival order.

    The state store keeps the preferred point per ICAO address and second. Once the watermark rules out further
    on-time points for a second, its points are emitted together and paired. Points whose timestamp is too far
    from their record's arrival time are written to ``untimely_points``.
    """
    points_df = trail_points(source.rows(), keep=["arrived_at"])
    arrival_s = unix_seconds("arrived_at")
    is_on_time = (
        col("pos_time")
        .between(arrival_s - LATE_AFTER_S, arrival_s + LATE_AFTER_S)
        .eqNullSafe(True)
    )
    position_fields_sql = ", ".join(
        name if name in POSITION_KEY else f"point.{name}"
        for name in POSITION_SCHEMA.names
    )
    finalized_df = (
        source.watermarked(
            points_df.filter(is_on_time).withColumn("clock", clamped_event_time()),
            "clock",
            SETTLED_AFTER_S,
        )
        .groupBy(*POSITION_KEY, "clock")
        .agg(
            F.min(ordered_struct(POINT_DEDUP_ORDER, nullable=POINT_DEDUP_ORDER)).alias(
                "point"
            )
        )
        # A plain select would propagate the aggregate's sort order, and a self-join computes a sorted batch twice.
        .selectExpr(f"inline(array(struct({position_fields_sql})))")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with Scratch(batch_df.sparkSession, "settled") as scratch:
            # Computing a batch commits its state, so it must run exactly once, even if the log already has its label.
            # Both sides of the self-join reuse one shuffle, so only the small result needs to be materialized.
            encounters_df = scratch.table(
                detect_encounters_from_positions(
                    filter_airborne(batch_df, rules), airports, rules=rules
                ),
                "found",
            )
            if database:
                database.append(encounters_df, f"{warehouse.root} {label}")
            warehouse.log().append(to_stored_encounters(encounters_df), label)

    untimely_df = points_df.filter(~is_on_time)
    return each_batch(
        "cross_snapshot", finalized_df, write_batch
    ) | build_append_writers(untimely_df, warehouse, "untimely_points")
