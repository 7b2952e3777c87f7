"""Relational databases over JDBC: parallel range reads and truncate-and-load writes.

Connection settings never live in code.  :func:`connection_from_conf` reads
them from the Spark configuration (``spark.fieldbook.jdbc.url``, ``.user``,
``.password``, ``.driver``), falling back to the environment variables
``FIELDBOOK_JDBC_URL``, ``FIELDBOOK_JDBC_USER``, ``FIELDBOOK_JDBC_PASSWORD`` and
``FIELDBOOK_JDBC_DRIVER``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.schemas import EMPLOYEES, WEATHER_TYPED

CONF_PREFIX = "spark.fieldbook.jdbc."
ENV_PREFIX = "FIELDBOOK_JDBC_"


@dataclass(frozen=True)
class Connection:
    """Where and as whom to connect; ``driver`` is the JDBC driver class, if it must be named."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def connection_from_conf(spark: SparkSession) -> Connection:
    """The connection configured for this session (Spark conf first, then environment)."""

    def setting(name: str) -> str | None:
        return spark.conf.get(CONF_PREFIX + name, None) or os.environ.get(ENV_PREFIX + name.upper())

    url = setting("url")
    if not url:
        raise RuntimeError(
            f"no database configured: set {CONF_PREFIX}url (or {ENV_PREFIX}URL) and the user and password"
        )
    return Connection(url, setting("user"), setting("password"), setting("driver"))


def read_table(
    spark: SparkSession,
    conn: Connection,
    table: str,
    partition_column: str | None = None,
    partitions: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table, optionally split into ``partitions`` ranges of ``partition_column``.

    Spark turns the bounds into ``partitions`` half-open ranges whose first and
    last are open-ended, so every row is read exactly once whatever the bounds;
    the bounds only balance the ranges.  Without ``bounds`` they are fetched
    first with one ``min``/``max`` query pushed to the database.
    """
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table)
    if partition_column and partitions > 1:
        if bounds is None:
            bounds = key_bounds(spark, conn, table, partition_column)
        lower, upper = bounds
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", max(upper, lower + 1))
            .option("numPartitions", partitions)
        )
    return reader.load()


def key_bounds(spark: SparkSession, conn: Connection, table: str, column: str) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**conn.options()).option("dbtable", query).load().first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def truncate_and_load(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> None:
    """Replace the rows of ``table`` with ``df``, keeping the table's definition.

    Spark truncates the table (or creates it when missing) and every partition
    inserts its rows over its own connection in batches, so running the load
    twice leaves the same table, not twice the rows.
    """
    (
        df.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .mode("overwrite")
        .save()
    )


def load_and_read_back(df: DataFrame, conn: Connection, table: str) -> DataFrame:
    """Truncate-and-load ``df`` into ``table`` and read the whole table back with ``df``'s column types."""
    truncate_and_load(df, conn, table)
    back = read_table(df.sparkSession, conn, table)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def run_weather_load(spark: SparkSession, tables_dir: str, table: str = "weather_observations") -> DataFrame:
    """Load the typed weather table into the configured database and read it back."""
    from fieldbook.plans.weather import observations

    back = load_and_read_back(observations(spark, tables_dir), connection_from_conf(spark), table)
    return back.select(*WEATHER_TYPED.fieldNames())


def run_employees_read(spark: SparkSession, tables_dir: str, table: str = "employees", partitions: int = 4) -> DataFrame:
    """Read the employees table of the configured database in ``partitions`` ranges of ``emp_no``."""
    df = read_table(spark, connection_from_conf(spark), table, "emp_no", partitions)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EMPLOYEES.fields])
