"""Paths on the cluster's shared file system and scratch space for intermediate results."""

import tempfile
import uuid
from pathlib import Path
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A file or directory on any file system accessible to Spark: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Check whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_on_local_disk(self) -> bool:
        """Check whether this path uses the local file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to this file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not exist, creating parent directories as needed."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


def is_local(spark: SparkSession) -> bool:
    """Check whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="skygap-")).as_uri())
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root. Paths are grouped by application for bulk cleanup."""
    return f"{get_checkpoint_root(spark)}/skygap/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, truncating its lineage. The checkpoint survives executor loss."""
    spark = df.sparkSession
    root = get_checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a working directory and read it back, giving Spark accurate size statistics.

    If it is below the broadcast threshold, a join can then broadcast it without first shuffling the other side.
    """
    return _write_and_reload(df, new_work_path(df.sparkSession, prefix))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for a temporary directory of intermediate results, deleted on exit.

    It is located under the checkpoint root, or under ``parent`` if its contents will be renamed into place there.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        path = (
            f"{parent}/_{prefix}-{uuid.uuid4().hex}"
            if parent
            else new_work_path(spark, prefix)
        )
        self.folder = SharedPath(spark, path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.folder._files.delete(self.folder._path, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``materialize``, but the result is only readable inside the ``with`` block."""
        return _write_and_reload(df, str(self.folder / name))
