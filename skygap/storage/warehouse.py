"""Warehouse layout: the tables that jobs maintain under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skygap.functions.times import utc_day
from skygap.schemas import (
    DAY,
    ENCOUNTER_SCHEMA,
    INSTANT,
    PAIR_KEY,
    SMALL,
    WHOLE,
    struct_of,
)
from skygap.storage.folders import SharedPath, new_work_path
from skygap.storage.table import BUCKET, Table

# Key columns of each table maintained by upserts.
TABLE_KEYS = {
    "pair_totals": PAIR_KEY,
    "pair_summary": PAIR_KEY,
    "latest_aircraft": ("icao",),
}
# Partition columns of each table.
PARTITION_COLUMNS = {
    # Raw data and its rejects.
    "records": ("utc_day", "utc_hour"),
    "broken_files": ("run_day",),
    "accepted_records": (),
    "rejected_records": (),
    "airports": (),
    "invalid_airport_lines": (),
    # The encounter log, written by every job and read by the map, and its auxiliary tables.
    "encounters": ("utc_day",),
    "airport_traffic": ("purge_no",),
    "encounters_by_run": ("run_day",),
    "step_files": ("run_day",),
    "trail_hours": (),
    # Results for the map and for monitoring.
    "map_tiles": ("zoom",),
    "aircraft_sketches": ("utc_day",),
    "identity_history": (),
    "model_scores": (),
    **dict.fromkeys(TABLE_KEYS, (BUCKET,)),
}
# Tables written by streaming queries through Spark's built-in file sink.
STREAM_OUTPUTS = (
    "episodes",
    "alerts",
    "traffic_windows",
    "late_records",
    "untimely_points",
    "feed_outages",
)
TABLE_NAMES = (*PARTITION_COLUMNS, *STREAM_OUTPUTS)

# Optional provenance of a log row: its source file, the run day of a backfill, the attempt number of a resumed run,
# and the number of rows merged into it by compaction.
PROVENANCE_SCHEMA = struct_of(
    file_id=WHOLE, arrived_at=INSTANT, run_day=DAY, attempt=SMALL, copies=WHOLE
)
STORED_ENCOUNTER_SCHEMA = StructType(
    [*struct_of(utc_day=DAY), *ENCOUNTER_SCHEMA, *PROVENANCE_SCHEMA]
)


@dataclass(frozen=True)
class ProgressMarkers:
    """Job progress that persists across restarts, stored as one empty file per marker."""

    folder: SharedPath

    def has(self, marker: str) -> bool:
        """Check whether the marker exists."""
        return (self.folder / marker).exists()

    def add(self, marker: str) -> None:
        """Create the marker if it does not exist."""
        if not self.has(marker):
            (self.folder / marker).write_text("")

    def count(self) -> int:
        """Return the number of markers."""
        return len(self.folder.names())


@dataclass(frozen=True)
class Warehouse:
    """A set of tables under a root directory accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared working directory."""
        return cls(spark, new_work_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Open a table listed in ``PARTITION_COLUMNS`` for writing, first completing any interrupted commit."""
        table = self._table(name)
        table.finish_changes()
        return table

    def log(self) -> Table:
        """Open the ``encounters`` table for writing, creating it if it does not exist."""
        table = self.table("encounters")
        table.create_if_absent(STORED_ENCOUNTER_SCHEMA)
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current rows of any table, including streaming outputs."""
        if name in STREAM_OUTPUTS:
            return self.spark.read.parquet(self.table_path(name))
        return self._table(name).read().drop(BUCKET)

    def read_log(self, *provenance_cols: str) -> DataFrame:
        """Read ``utc_day``, the encounter columns and the given ``PROVENANCE_SCHEMA`` columns from ``encounters``."""
        return self.read("encounters").selectExpr(
            "utc_day", *ENCOUNTER_SCHEMA.names, *provenance_cols
        )

    def progress(self, job_name: str) -> ProgressMarkers:
        """Return a job's progress markers."""
        return ProgressMarkers(
            SharedPath(self.spark, f"{self.root}/_progress/{job_name}")
        )

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded data across all tables, which are safe to delete."""
        return [
            path
            for name in PARTITION_COLUMNS
            for path in self._table(name).replaced_paths()
        ]

    def table_path(self, name: str) -> str:
        """Return a table's data directory."""
        return f"{self.root}/{name}"

    def model_path(self, name: str) -> str:
        """Return the directory that holds the saved versions of a trained model."""
        return f"{self.root}/_models/{name}"

    def stream_path(self, name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/_streams/{name}"

    def _table(self, name: str) -> Table:
        return Table(self.spark, self.table_path(name), PARTITION_COLUMNS[name])


def to_stored_encounters(encounters_df: DataFrame) -> DataFrame:
    """Conform encounters to the log schema, deriving ``utc_day`` and filling missing provenance columns with null."""
    existing_cols = set(encounters_df.columns)
    provenance_cols = (
        (
            field.name
            if field.name in existing_cols
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in PROVENANCE_SCHEMA
    )
    return encounters_df.select(utc_day(), *ENCOUNTER_SCHEMA.names, *provenance_cols)


def collect_day_partitions(df: DataFrame) -> list[str | None]:
    """Collect the distinct log partitions for ``pos_time`` as strings, since a bad timestamp may not fit a date."""
    return [day for (day,) in df.select(utc_day().cast("string")).distinct().collect()]
