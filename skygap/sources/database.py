"""JDBC access to the relational table that serves encounters to the map."""

import uuid
from bisect import bisect
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import accumulate

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from skygap.functions.times import HOUR_S
from skygap.storage.folders import checkpoint, is_local

SETTING_PREFIX = "spark.skygap.database."
DEFAULT_TABLE = "encounters"
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC reader and writer for a single database table.

    Attributes:
        properties: ``user``, ``password`` and any other JDBC options.
        connections: Maximum number of tasks that access the database concurrently.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    table: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def is_configured(cls, spark: SparkSession) -> bool:
        """Return whether a database URL is set in the session config."""
        return bool(spark.conf.get(f"{SETTING_PREFIX}url", None))

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from ``spark.skygap.database.url``, ``.table``, ``.user``, ``.password`` and so on."""
        if not cls.is_configured(spark):
            raise ValueError(
                f"set {SETTING_PREFIX}url to the JDBC address of the database"
            )
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = settings.pop("url")
        table = settings.pop("table", DEFAULT_TABLE)
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, table, settings, connections)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for testing. Requires local mode, as only this process can access it."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot reach an in-process database; set {SETTING_PREFIX}url"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Disable predicate pushdown because Derby cannot compare CLOB columns.
        properties = {"pushDownPredicate": "false"}
        return cls(
            spark,
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            properties=properties,
        )

    def append(self, df: DataFrame, batch_label: str | None = None) -> None:
        """Append rows atomically and exactly once, creating the table if it does not exist.

        A task that is lost after committing is retried, which would insert duplicates. Rows are therefore
        written to a staging table, then copied to the target in one transaction once the row count is verified.

        Args:
            batch_label: Idempotency key, recorded in ``<table>_batches`` in the same transaction.
                The append is skipped if the key is already recorded.
        """
        self._insert(df.limit(0), self.table)
        with self._connection() as connection:
            batch_log_statements = []
            if batch_label:
                batches_table = f"{self.table}_batches"
                digest = int.from_bytes(
                    sha256(batch_label.encode()).digest()[:7], "big"
                )
                self._insert(self.spark.range(0), batches_table)
                if _rows(
                    connection,
                    f"SELECT * FROM {batches_table} WHERE {_quote_identifier(connection, 'id')} = {digest}",
                ):
                    return
                batch_log_statements.append(
                    f"INSERT INTO {batches_table} VALUES ({digest})"
                )
            df = checkpoint(df)
            expected_count = df.count()
            columns = ", ".join(
                _quote_identifier(connection, name) for name in df.columns
            )
            for _ in range(_STAGING_ATTEMPTS):
                with self._staging_table(connection, df) as staging_table:
                    self._insert(df, staging_table)
                    if _rows(connection, f"SELECT COUNT(*) FROM {staging_table}") == [
                        [expected_count]
                    ]:
                        insert_sql = f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
                        _execute_transaction(
                            connection, insert_sql, *batch_log_statements
                        )
                        return
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.table}"
        )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned into ``pos_time`` ranges with roughly equal row counts."""
        with self._connection() as connection:
            time_column = _quote_identifier(connection, "pos_time")
            hours_sql = f"SELECT {time_column} - MOD({time_column}, {HOUR_S}) AS hour_start FROM {self.table}"
            hourly_counts = _rows(
                connection,
                f"SELECT hour_start, COUNT(*) FROM ({hours_sql}) h GROUP BY hour_start ORDER BY 1",
            )
        cumulative_counts = list(accumulate(count for _, count in hourly_counts))
        split_indices = range(1, self.connections) if hourly_counts else ()
        boundaries = sorted(
            {
                hourly_counts[
                    bisect(
                        cumulative_counts,
                        cumulative_counts[-1] * index // self.connections,
                    )
                ][0]
                for index in split_indices
            }
        )
        lower_bounds = [
            "1 = 1",
            *(f"{time_column} >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"{time_column} < {boundary}" for boundary in boundaries),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        return self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates,
            properties=dict(self.properties),
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": "5000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, table, "append", options)

    @contextmanager
    def _staging_table(self, connection: JavaObject, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        self._insert(df.limit(0), staging_table)
        try:
            yield staging_table
        finally:
            _execute_transaction(connection, f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{name}{quote}"


def _execute_transaction(connection: JavaObject, *statements: str) -> None:
    """Execute statements in a single transaction."""
    connection.setAutoCommit(False)
    try:
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)


def _rows(connection: JavaObject, query: str) -> list[list[int]]:
    """Execute a query and return its rows as lists of integers. Intended for small result sets."""
    result_set = connection.createStatement().executeQuery(query)
    rows = []
    try:
        column_indices = range(1, result_set.getMetaData().getColumnCount() + 1)
        while result_set.next():
            rows.append([result_set.getLong(index) for index in column_indices])
        return rows
    finally:
        result_set.close()
