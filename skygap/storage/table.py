"""Plain partitioned Parquet tables, readable by any client, and the protocol for committing changes to them.

Spark cannot overwrite a table while reading from it, and retrying an interrupted append duplicates
rows. These changes are therefore staged next to the table and then renamed into place::

    encounters/utc_day=2017-01-01/            table data
    _changes/encounters/ready/<label>/        fully staged; if the job is interrupted, the next writer commits it
    _changes/encounters/done/<label>/         committed; superseded data is kept under replaced/

A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from skygap.storage.folders import Scratch, SharedPath

# Validates the staged rows and raises to abort the commit.
Check = Callable[[DataFrame], None]

BUCKET = "bucket"
_BUCKETS = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Change types, used as staging directory names: append files, overwrite partitions, or overwrite the whole table.
_FILES = "files"
_PARTITIONS = "partitions"
_WHOLE = "whole"


class Table:
    """A Parquet table, optionally partitioned by date or integer columns.

    A ``label`` acts as an idempotency key: the change is applied once, however often it is retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._folder = SharedPath(spark, self.path)
        parent, _, name = self._folder.qualified().rpartition("/")
        self._changes = SharedPath(spark, f"{parent}/_changes/{name}")
        # Directories written entirely by this instance. Only these are deleted when they are replaced.
        self._own: set[str] = set()

    def exists(self) -> bool:
        """Check whether the table has been created, even if it is empty."""
        return (self._changes / "schema.json").exists()

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of the first partition column."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        directories = (
            [self._folder]
            if partitions is None
            else [self._folder / name for name in self._names_of(partitions)]
        )
        return self._read(self._folder, directories, self._schema())

    def has(self, label: str) -> bool:
        """Check whether the change with this label has been committed."""
        return (self._changes / f"done/{label}").exists()

    def replaced_paths(self) -> list[str]:
        """Return the paths of data superseded by later runs, which readers no longer need."""
        done_dir = self._changes / "done"
        return [
            str(path)
            for label in done_dir.names()
            if (path := done_dir / f"{label}/replaced").exists()
        ]

    def create_if_absent(self, schema: StructType) -> None:
        """Store the schema so the table is readable even when empty. Raise if it differs from an existing schema."""
        if not self.exists():
            temp_file = self._changes / f"{uuid.uuid4().hex}.draft"
            temp_file.write_text(_to_storage_schema(schema).json())
            temp_file.rename(self._changes / "schema.json")
        elif _to_storage_schema(schema) != self._schema():
            raise ValueError(
                f"rows of {schema.simpleString()} do not fit the table at {self.path}"
            )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows without modifying existing data."""
        if label:
            self._change(df, _FILES, label)
        else:
            self.create_if_absent(df.schema)
            self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object], label: str | None = None
    ) -> None:
        """Overwrite the given partitions of the first partition column. Those with no new rows are left empty."""
        self._change(df, _PARTITIONS, label, self._names_of(partitions))

    def replace(
        self, df: DataFrame, label: str | None = None, check: Check | None = None
    ) -> None:
        """Overwrite the whole table, provided that the new rows pass ``check``."""
        self._change(df, _WHOLE, label, check=check)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert rows (one per key) by rewriting the affected buckets. The table must be partitioned by ``BUCKET``."""
        with Scratch(self.spark, "upsert") as scratch:
            updates_df = scratch.table(
                df.withColumn(BUCKET, pmod(xxhash64(*keys), lit(_BUCKETS))), "changed"
            )
            affected_buckets = [
                bucket for (bucket,) in updates_df.select(BUCKET).distinct().collect()
            ]
            self.create_if_absent(updates_df.schema)
            unchanged_df = self.read(affected_buckets).join(
                updates_df, list(keys), "left_anti"
            )
            self.replace_partitions(
                updates_df.unionByName(unchanged_df), affected_buckets, label
            )

    def finish_changes(self) -> None:
        """Commit all fully staged changes. Completed renames are skipped, so this is safe to retry."""
        for label in (self._changes / "ready").names():
            change_dir = self._changes / f"ready/{label}"
            _move_files(change_dir / _FILES, self._folder)
            for name in _list_visible_names(change_dir / _PARTITIONS):
                self._swap(
                    change_dir / f"{_PARTITIONS}/{name}",
                    self._folder / name,
                    change_dir / f"replaced/{name}",
                )
            if (change_dir / _WHOLE).exists():
                self._swap(change_dir / _WHOLE, self._folder, change_dir / "replaced")
            change_dir.rename(self._changes / f"done/{label}")

    def _change(
        self,
        df: DataFrame,
        change_type: str,
        label: str | None,
        partitions: Iterable[str] = (),
        check: Check | None = None,
    ) -> None:
        label = label or uuid.uuid4().hex
        self.finish_changes()
        if self.has(label):
            return
        with Scratch(self.spark, "staging", str(self._changes)) as scratch:
            staging_dir = scratch.folder / change_type
            self._writer(df).parquet(str(staging_dir))
            if change_type == _PARTITIONS and (
                unexpected := set(_list_visible_names(staging_dir)).difference(
                    partitions
                )
            ):
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected)}"
                )
            if check:
                check(self._read(staging_dir, [staging_dir], df.schema))
            for name in partitions:
                (staging_dir / name).make_folder()
            self.create_if_absent(df.schema)
            self._publish(scratch.folder, label)

    def _publish(self, staging_dir: SharedPath, label: str) -> None:
        staging_dir.rename(self._changes / f"ready/{label}")
        self.finish_changes()

    def _swap(self, source: SharedPath, target: SharedPath, backup: SharedPath) -> None:
        with Scratch(self.spark, "superseded", str(self._changes)) as trash:
            if target.exists():
                target.rename(trash.folder if str(target) in self._own else backup)
            source.rename(target)
        self._own.add(str(target))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.partition_by:
            return df.write
        # Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
        return df.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        )

    def _read(
        self, base_path: SharedPath, directories: list[SharedPath], schema: StructType
    ) -> DataFrame:
        paths = [str(directory) for directory in directories if directory.exists()]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty.
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(base_path))
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads((self._changes / "schema.json").read_text())
        )

    def _names_of(self, partitions: Iterable[object]) -> list[str]:
        return sorted(
            {
                f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
                for value in partitions
            }
        )


def _to_storage_schema(schema: StructType) -> StructType:
    """Normalize a schema to match Parquet reads: all fields nullable and no column metadata."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toNullable()


def _list_visible_names(directory: SharedPath) -> list[str]:
    return [name for name in directory.names() if not name.startswith(("_", "."))]


def _move_files(source: SharedPath, target: SharedPath) -> None:
    for name in _list_visible_names(source):
        if name.endswith(".parquet"):
            (source / name).rename(target / name)
        else:
            _move_files(source / name, target / name)
