"""Create and configure a Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and streams run the same stages repeatedly; these two settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Compressed input expands about sixfold when unpacked, so this yields roughly 200 MB per task.
_INPUT_BYTES_PER_PARTITION = 32 * 1024**2


def build_session(
    app_name: str = "skygap", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to fit the input size; AQE coalesces any small partitions."""
    required_partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
    if required_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", required_partitions)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
