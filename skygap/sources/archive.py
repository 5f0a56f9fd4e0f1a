"""Read the snapshot archive in slices, so that each job step scans only the files it needs."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring_index, when

from skygap.functions.times import parse_day
from skygap.session import scale_shuffle_partitions
from skygap.sources.snapshots import (
    FILE_NAME_PATTERN,
    LARGE_ROW_WRITE_OPTIONS,
    filter_files_by_day,
    day_from_path,
    hour_from_path,
    read_minute_paths,
)
from skygap.storage.folders import Scratch, SharedPath

ALL_HOURS = range(24)


@dataclass(frozen=True)
class Portion:
    """A subset of snapshot files, selected by the day and hour in their paths. Invalid file names map to hour 0."""

    days: Sequence[date]
    hours: range = ALL_HOURS

    def of(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to those in this slice."""
        return filter_files_by_day(files, *self.days).filter(self.in_hours())

    def in_hours(self) -> Column:
        """Return a predicate that checks whether ``file_path`` is within this slice's hour range."""
        return coalesce(hour_from_path(), lit(0)).between(
            self.hours.start, self.hours.stop - 1
        )


class Archive(ABC):
    """Interface for reading all delivered snapshot files."""

    @staticmethod
    def of(files: "Archive | DataFrame") -> "Archive":
        """Wrap a DataFrame of snapshot files in a ``TableArchive``, or return an existing archive unchanged."""
        return files if isinstance(files, Archive) else TableArchive(files)

    @abstractmethod
    def days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> dict[date, int]:
        """Count validly named files per non-empty day in the range, in date order, without reading file contents."""

    @abstractmethod
    def read(self, archive_slice: Portion) -> DataFrame:
        """Read the snapshot files in one slice."""

    def read_each(self, slices: Sequence[Portion]) -> Iterator[DataFrame]:
        """Read non-overlapping slices one at a time. Consume each DataFrame before advancing the iterator."""
        return map(self.read, slices)


@dataclass(frozen=True)
class TableArchive(Archive):
    """An archive backed by an unordered table with one row per delivered file."""

    files: DataFrame

    def days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> dict[date, int]:
        counts = (
            self.files.groupBy(day_from_path().alias("day"))
            .count()
            .filter("day IS NOT NULL")
            .collect()
        )
        return {
            day: count for day, count in sorted(counts) if start_date <= day <= end_date
        }

    def read(self, archive_slice: Portion) -> DataFrame:
        return archive_slice.of(self.files)

    def read_each(self, slices: Sequence[Portion]) -> Iterator[DataFrame]:
        """Scan the table once and stage it partitioned by slice, since per-slice filters may not prune the scan."""
        if len(slices) < 2:
            yield from map(self.read, slices)
            return
        day_folder = substring_index("file_path", "/", 1)
        predicates = (
            day_folder.isin([str(day) for day in archive_slice.days])
            & archive_slice.in_hours()
            for archive_slice in slices
        )
        slice_index = coalesce(
            *(when(predicate, index) for index, predicate in enumerate(predicates))
        )
        selected_files = filter_files_by_day(
            self.files, *(day for archive_slice in slices for day in archive_slice.days)
        )
        spark = selected_files.sparkSession
        with Scratch(spark, "portions") as scratch:
            indexed_files = selected_files.withColumn("portion", slice_index).filter(
                "portion IS NOT NULL"
            )
            indexed_files.write.options(**LARGE_ROW_WRITE_OPTIONS).partitionBy(
                "portion"
            ).parquet(str(scratch.folder))
            for index in range(len(slices)):
                (partition_path := scratch.folder / f"portion={index}").make_folder()
                yield spark.read.schema(selected_files.schema).parquet(
                    str(partition_path)
                )


@dataclass(frozen=True)
class FolderArchive(Archive):
    """An archive backed by one feed's raw files in ``folder/<day>/``. Only the requested day folders are listed."""

    spark: SparkSession
    folder: str
    feed_id: int = 0

    def days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> dict[date, int]:
        root = SharedPath(self.spark, self.folder)
        counts = {}
        if not root.exists():
            raise FileNotFoundError(f"{self.folder} has no files for any day")
        for name in root.names():
            with suppress(ValueError):
                if start_date <= (day := parse_day(name)) <= end_date:
                    counts[day] = sum(
                        bool(re.fullmatch(FILE_NAME_PATTERN, f"{name}/{file}"))
                        for file in (root / name).names()
                    )
        return {day: count for day, count in counts.items() if count}

    def read(self, archive_slice: Portion) -> DataFrame:
        root = SharedPath(self.spark, self.folder)
        paths = [
            str(day)
            for day in sorted(set(archive_slice.days))
            if (root / str(day)).exists()
        ]
        if archive_slice.hours != ALL_HOURS:
            file_paths = (
                f"{day}/{name}" for day in paths for name in (root / day).names()
            )
            paths = [
                path for path in file_paths if _parse_hour(path) in archive_slice.hours
            ]
        if not paths:
            raise FileNotFoundError(
                f"{self.folder} has no files for {', '.join(map(str, archive_slice.days))}"
            )
        scale_shuffle_partitions(
            self.spark, sum((root / path).size() for path in paths)
        )
        return read_minute_paths(
            self.spark, [f"{root}/{path}" for path in paths], self.feed_id
        )


def _parse_hour(path: str) -> int:
    match = re.fullmatch(FILE_NAME_PATTERN, path)
    return int(match[2]) if match else 0
