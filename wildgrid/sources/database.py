"""Export DataFrames to a relational database over JDBC."""

import uuid
from contextlib import closing
from dataclasses import dataclass, field
from typing import Self

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.session import is_local
from wildgrid.sources.scratch import materialise

SETTINGS_PREFIX = "spark.wildgrid.jdbc."


def embedded_database_url(sc: SparkContext) -> str:
    """Return the URL of a new in-memory Derby database. It runs in-process, opens no port and writes no log file."""
    properties = sc._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:wildgrid_{uuid.uuid4().hex};create=true"


@dataclass(frozen=True)
class Connection:
    """A JDBC URL and connection properties. Both are omitted from ``repr`` to avoid leaking credentials."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Read ``spark.wildgrid.jdbc.url``, and ``user``, ``password`` or any other JDBC option under that prefix.

        For trial runs, a local session without a URL falls back to an embedded database visible only to this process.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            return cls(settings.pop("url"), settings)
        if not is_local(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(embedded_database_url(spark.sparkContext))


def jdbc_export(
    df: DataFrame, connection: Connection, table: str, num_partitions: int = 8
) -> None:
    """Atomically append rows to a table, preserving duplicate rows and creating the table if it does not exist."""
    append_staged(with_staging_keys(materialise(df)), connection, table, num_partitions)


def export_files(
    spark: SparkSession,
    path: str,
    connection: Connection,
    table: str,
    file_format: str = "parquet",
) -> None:
    """Append the rows of a file or directory to a table. Parquet input is exported without an intermediate copy."""
    df = spark.read.load(path, file_format)
    append_staged(
        with_staging_keys(df if file_format == "parquet" else materialise(df)),
        connection,
        table,
    )


def with_staging_keys(parquet_df: DataFrame) -> DataFrame:
    """Add a unique row key (file path hash and row index) and a random nonce that distinguishes write attempts."""
    return parquet_df.select(
        "*",
        F.xxhash64("_metadata.file_path").alias("staged_file"),
        F.col("_metadata.row_index").alias("staged_row"),
        F.expr("double(reflect('java.lang.Math', 'random'))").alias("staged_lot"),
    )


def append_staged(
    staged_df: DataFrame, connection: Connection, table: str, num_partitions: int = 8
) -> None:
    """Append each row from ``with_staging_keys`` exactly once.

    A task that is retried after losing its executor may insert its rows twice. Tasks therefore write to a staging
    table, which the database deduplicates by row key and then inserts into the target in a single statement.
    """
    spark = staged_df.sparkSession
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    options = {
        "batchsize": "10000",
        "numPartitions": str(num_partitions),
    } | connection.properties
    *data_cols, file_col, row_col, nonce = (
        _quote_identifier(spark, connection, name) for name in staged_df.columns
    )
    staged_df.drop(*staged_df.columns[-3:]).limit(0).write.jdbc(
        connection.url, table, "append", options
    )
    staged_df.limit(0).write.jdbc(connection.url, staging, "append", options)
    try:
        staged_df.write.jdbc(connection.url, staging, "append", options)
        duplicates_query = f"SELECT {file_col} FROM {staging} GROUP BY {file_col}, {row_col} HAVING COUNT(*) > 1"
        if not _read_query(spark, connection, duplicates_query).isEmpty():
            key_match = " AND ".join(
                f"other.{column} = {staging}.{column}" for column in (file_col, row_col)
            )
            lower_nonce_query = f"SELECT 1 FROM {staging} other WHERE {key_match} AND other.{nonce} < {staging}.{nonce}"
            _execute(
                spark,
                connection,
                f"CREATE INDEX by_row_{staging[-12:]} ON {staging} ({file_col}, {row_col})",
            )
            _execute(
                spark,
                connection,
                f"DELETE FROM {staging} WHERE EXISTS ({lower_nonce_query})",
            )
        columns = ", ".join(data_cols)
        _execute(
            spark,
            connection,
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
        )
    finally:
        _execute(spark, connection, f"DROP TABLE {staging}")


def jdbc_source(
    spark: SparkSession,
    connection: Connection,
    table: str,
    partition_col: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table in parallel, range-partitioned on an integer column (by default the first one, if any)."""
    table_df = spark.read.jdbc(connection.url, table, properties=connection.properties)
    partition_col = partition_col or next(
        (name for name, dtype in table_df.dtypes if dtype in ("int", "bigint")), None
    )
    if partition_col is None:
        return table_df
    column = _quote_identifier(spark, connection, partition_col)
    low, high = _read_query(
        spark,
        connection,
        f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}",
    ).first()
    return spark.read.jdbc(
        connection.url,
        table,
        partition_col,
        low or 0,
        high or 0,
        num_partitions,
        properties=connection.properties,
    )


def _read_query(spark: SparkSession, connection: Connection, query: str) -> DataFrame:
    return spark.read.jdbc(
        connection.url, f"({query}) answer", properties=connection.properties
    )


def _quote_identifier(spark: SparkSession, connection: Connection, name: str) -> str:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        connection.url
    ).quoteIdentifier(name)


def _execute(spark: SparkSession, connection: Connection, statement: str) -> None:
    properties = spark._jvm.java.util.Properties()
    properties.putAll(connection.properties)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(connection.url, properties)
    ) as jdbc_conn:
        jdbc_conn.createStatement().executeUpdate(statement)
