"""Weekly fire-call counts kept current while dispatch records stream in.

Two streams share the landing folder.  Dispatches per ISO week need no state:
each batch adds its row counts.  Distinct calls per week need to know whether
a call number was already seen that week, which a streaming de-duplication on
(year, week, call number) tracks; each batch then adds its first sightings.
The current answer joins the two result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.schemas import FIRE_CALLS
from fieldbook.streaming.results import read_result, run_available, sum_merge, versioned_sink

WEEK_KEY = ["year", "week"]

_COUNT_SCHEMA = {
    name: T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField(name, T.LongType()),
        ]
    )
    for name in ("calls", "dispatches")
}


def dispatch_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dispatch rows from Parquet files in ``landing`` with their ISO week-based year and week.

    Rows whose call date does not parse as ``MM/dd/yyyy`` are left out.
    """
    reader = spark.readStream.schema(FIRE_CALLS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    day = F.try_to_date(F.col("CallDate"), "MM/dd/yyyy")
    rows = reader.load(landing).withColumn("_day", day).where(F.col("_day").isNotNull())
    return rows.select(
        F.extract(F.lit("YEAROFWEEK"), F.col("_day")).cast("int").alias("year"),
        F.weekofyear("_day").alias("week"),
        "CallNumber",
    )


def weekly_writers(spark: SparkSession, landing: str, result: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """The two stream writers (dispatches, distinct calls) maintaining the tables below ``result``."""
    rows = dispatch_stream(spark, landing, max_files_per_trigger)
    dispatch_sink = versioned_sink(f"{result}/dispatches", _COUNT_SCHEMA["dispatches"], sum_merge(WEEK_KEY, ["dispatches"]))
    calls_sink = versioned_sink(f"{result}/calls", _COUNT_SCHEMA["calls"], sum_merge(WEEK_KEY, ["calls"]))

    def add_dispatches(batch: DataFrame, batch_id: int) -> None:
        dispatch_sink(batch.groupBy(*WEEK_KEY).agg(F.count("*").alias("dispatches")), batch_id)

    def add_calls(batch: DataFrame, batch_id: int) -> None:
        calls_sink(batch.groupBy(*WEEK_KEY).agg(F.count("*").alias("calls")), batch_id)

    first_calls = rows.dropDuplicates(["year", "week", "CallNumber"])
    return [
        rows.writeStream.foreachBatch(add_dispatches).outputMode("append").option("checkpointLocation", f"{checkpoint}/dispatches"),
        first_calls.writeStream.foreachBatch(add_calls).outputMode("append").option("checkpointLocation", f"{checkpoint}/calls"),
    ]


def read_weekly(spark: SparkSession, result: str) -> DataFrame:
    """Current weekly counts: ``year, week, calls, dispatches``."""
    calls = read_result(spark, f"{result}/calls", _COUNT_SCHEMA["calls"])
    dispatches = read_result(spark, f"{result}/dispatches", _COUNT_SCHEMA["dispatches"])
    return dispatches.join(calls, WEEK_KEY, "left").select(
        "year", "week", F.coalesce("calls", F.lit(0)).alias("calls"), "dispatches"
    )


def weekly_available(spark: SparkSession, landing: str, result: str, checkpoint: str, **kw) -> DataFrame:
    """Process all new dispatch files into the weekly tables, then stop; returns the current counts."""
    for writer in weekly_writers(spark, landing, result, checkpoint, **kw):
        run_available(writer)
    return read_weekly(spark, result)
