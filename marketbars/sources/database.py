"""JDBC table access with idempotent loads and parallel reads."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.marketbars.jdbc."
DEFAULT_CONNECTIONS = 8
LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class TableSpec:
    """A table's primary ``key``, single-column ``indexes`` and SQL column type overrides.

    The key column must be non-nullable in the Spark schema.
    """

    key: str | None = None
    indexes: Sequence[str] = ()
    column_types: str | None = None


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``; ``options`` such as ``user`` are passed to Spark's JDBC source.

    The ``numPartitions`` option limits the number of concurrent connections per scan or load.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.marketbars.jdbc.*``, or None without a URL."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @property
    def connections(self) -> int:
        """The maximum number of concurrent JDBC connections."""
        return int(self.options.get("numPartitions", DEFAULT_CONNECTIONS))

    def table(self, name: str) -> DataFrame:
        """Read a table over a single connection, for queries whose filters can be pushed down."""
        options = {
            key: value for key, value in self.options.items() if key != "numPartitions"
        }
        return self.spark.read.jdbc(self.url, name, properties=options)

    def scan(self, name: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column ``split_by``."""
        column = self._quoted(split_by)
        low, high = self._answer(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
        )
        properties = {"fetchsize": "10000", **self.options}
        return self.spark.read.jdbc(
            self.url,
            name,
            split_by,
            low or 0,
            high or 0,
            self.connections,
            properties=properties,
        )

    def load(
        self,
        df: DataFrame,
        name: str,
        load_id: int | None,
        spec: TableSpec = TableSpec(),
    ) -> None:
        """Append rows tagged with ``load_id``, or overwrite the table if ``load_id`` is None.

        Spark commits each partition separately, so a failed run leaves a partial load, and a
        retried task writes duplicates or violates the primary key. To stay idempotent, existing
        rows with this ID are deleted first, and the load is retried if the final row count does
        not match. The table is created if it does not exist.
        """
        from_clause = f"FROM {name}"
        if load_id is not None:
            df = df.withColumn("load_id", F.lit(load_id))
            from_clause += f" WHERE {self._quoted('load_id')} = {int(load_id)}"
        self.create(df, name, spec)
        expected, last_error = df.count(), None
        for _ in range(LOAD_ATTEMPTS):
            self._execute(f"DELETE {from_clause}")
            try:
                self._append(df, name, spec.column_types)
            except Py4JJavaError as error:
                last_error = error
            (actual,) = self._answer(f"SELECT COUNT(*) AS n_rows {from_clause}")
            if actual == expected:
                return
            log.warning(
                "load %s of %s has %d rows instead of %d",
                load_id,
                name,
                actual,
                expected,
            )
        raise RuntimeError(
            f"load {load_id} of {name} never had its {expected} rows"
        ) from last_error

    def upsert(self, df: DataFrame, name: str, spec: TableSpec) -> None:
        """Atomically upsert rows by primary key.

        Executors write to the staging table ``<name>_staged``, which is merged in one transaction.
        """
        staging_table = f"{name}_staged"
        key = self._quoted(spec.key)
        columns = ", ".join(map(self._quoted, df.columns))
        self.create(df, name, spec)
        self.load(df, staging_table, None, TableSpec(spec.key, (), spec.column_types))
        self._execute(
            f"DELETE FROM {name} WHERE {key} IN (SELECT {key} FROM {staging_table})",
            f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}",
        )

    def indexed_columns(self, name: str) -> dict[str, bool]:
        """Map each indexed column of a table to whether its index is unique."""
        with closing(self._connect()) as connection:
            metadata, columns = connection.getMetaData(), {}
            name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
            schema, _, table = name.rpartition(".")
            table_identifier = (connection.getCatalog(), schema or None, table)
            indexes = metadata.getIndexInfo(*table_identifier, False, True)
            while indexes.next():
                columns[indexes.getString("COLUMN_NAME")] = not indexes.getBoolean(
                    "NON_UNIQUE"
                )
            return columns

    def create(self, df: DataFrame, name: str, spec: TableSpec) -> None:
        """Create a table with the schema of ``df``, its primary key and its indexes, if missing."""
        self._append(df.filter("false"), name, spec.column_types)
        indexed = self.indexed_columns(name)
        if spec.key and spec.key not in indexed:
            self._execute(
                f"ALTER TABLE {name} ADD PRIMARY KEY ({self._quoted(spec.key)})"
            )
        for column in spec.indexes:
            if column not in indexed:
                index_name = f"{name.rpartition('.')[2]}_by_{column}"
                self._execute(
                    f"CREATE INDEX {index_name} ON {name} ({self._quoted(column)})"
                )

    def _append(self, df: DataFrame, name: str, column_types: str | None) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        if column_types:
            options["createTableColumnTypes"] = column_types
        df.write.jdbc(self.url, name, mode="append", properties=options)

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _answer(self, query: str) -> Row:
        return self.table(f"({query}) answer").first()

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction. Spark's JDBC source can only read and insert."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty, temporary in-memory Derby database, visible only to this process."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:bars{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the session's configured database, falling back to an embedded one in local mode."""
    if configured := Database.from_settings(spark):
        yield configured
    else:
        with embedded_database(spark) as embedded:
            yield embedded
