"""Plans that replay a stored table through a streaming job, with a restart after every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skygap.schemas import ENCOUNTER_SCHEMA, ENCOUNTER_KEY
from skygap.sources.tables import InputTables
from skygap.storage.warehouse import Warehouse
from skygap.streaming import detection, meetings, monitors
from skygap.streaming.runner import Job, replay

_ARRIVAL_ORDER = "unix_micros(arrived_at)"


def _replay_and_read(
    job: Job, df: DataFrame, order_by: str | None, table: str
) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    replay(job, df, warehouse, order_by)
    return warehouse.read(table)


def stream_minute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process snapshot files as they arrive, writing each file's encounters exactly once."""
    inputs = InputTables(spark, data_dir)
    job = partial(detection.encounters_per_file, airports=inputs.airports())
    encounters = _replay_and_read(
        job, inputs.snapshot_files(), _ARRIVAL_ORDER, "encounters"
    )
    return encounters.selectExpr("file_id", *ENCOUNTER_SCHEMA.names)


def stream_cross_snapshot_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters across overlapping snapshots as records arrive, deduplicated by pair and second."""
    inputs = InputTables(spark, data_dir)
    job = partial(detection.encounters_across_snapshots, airports=inputs.airports())
    return _replay_and_read(
        job, inputs.spread_reports(), _ARRIVAL_ORDER, "encounters"
    ).selectExpr(*ENCOUNTER_SCHEMA.names)


def stream_encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the encounter stream into episodes and write each episode once it has ended."""
    encounters = (
        InputTables(spark, data_dir).encounter_log().select(*ENCOUNTER_KEY, "distance")
    )
    return _replay_and_read(meetings.episodes, encounters, "pos_time", "episodes")


def stream_encounter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert on a pair's first encounter, then throttle to at most one every two minutes."""
    encounters = (
        InputTables(spark, data_dir).encounter_log().select(*ENCOUNTER_KEY, "distance")
    )
    return _replay_and_read(meetings.alerts, encounters, "pos_time", "alerts")


def stream_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the closest-approach table from encounters that may arrive out of order."""
    return _replay_and_read(
        meetings.closest_approaches,
        InputTables(spark, data_dir).encounter_log(),
        None,
        "pair_summary",
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per one-degree grid cell over sliding ten-minute windows."""
    return _replay_and_read(
        monitors.traffic_windows,
        InputTables(spark, data_dir).spread_reports(),
        _ARRIVAL_ORDER,
        "traffic_windows",
    )


def stream_latest_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each aircraft's last known position from records that may arrive out of order."""
    records = (
        InputTables(spark, data_dir)
        .aircraft_reports()
        .select("icao", *monitors.LAST_KNOWN_COLUMNS)
    )
    return _replay_and_read(monitors.latest_aircraft, records, None, "latest_aircraft")


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minutes for which a feed delivered no valid file on time."""
    return _replay_and_read(
        monitors.feed_outages,
        InputTables(spark, data_dir).snapshot_files(),
        _ARRIVAL_ORDER,
        "feed_outages",
    )
