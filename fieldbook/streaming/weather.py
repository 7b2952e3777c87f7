"""Weather lines as a stream: continuous ingest and low-visibility days kept current.

Raw lines arrive as text files in a landing folder.  The file source records
in its checkpoint which files each micro-batch took, and the Parquet file
sink commits output files in its own log, so a stopped job restarted on the
same checkpoint neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.plans import weather
from fieldbook.schemas import WEATHER_TYPED
from fieldbook.streaming.results import best_merge, read_result, run_available, sum_merge, versioned_sink


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw weather lines from text files as they appear in ``landing`` (oldest files first)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def ingest_writer(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """A stream writer parsing new lines and appending them to the typed Parquet table at ``table``."""
    typed = weather.typed(line_stream(spark, landing, max_files_per_trigger))
    return (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )


def ingest_available(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every file not yet ingested, then stop; returns the typed table.

    Each run resumes from ``checkpoint``: files already ingested are skipped,
    so a rerun with no new files changes nothing.
    """
    run_available(ingest_writer(spark, landing, table, checkpoint, max_files_per_trigger))
    return read_typed_table(spark, table)


def start_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, interval: str = "1 minute"):
    """Start continuous ingest, one micro-batch per ``interval``; returns the streaming query."""
    return ingest_writer(spark, landing, table, checkpoint).trigger(processingTime=interval).start()


def read_typed_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed table written by the stream (only committed files are read)."""
    return spark.read.schema(WEATHER_TYPED).parquet(table)


LOW_VISIBILITY_SCHEMA = T.StructType(
    [
        T.StructField("WeatherStation", T.StringType()),
        T.StructField("ObsYear", T.IntegerType()),
        T.StructField("CountWeatherStation", T.LongType()),
    ]
)


def low_visibility_writer(
    spark: SparkSession, landing: str, result: str, checkpoint: str, below: int = 200, max_files_per_trigger: int | None = None
):
    """A stream writer keeping the low-visibility days per station and year at ``result``.

    Each (station, date) pair with low visibility passes the streaming
    de-duplication once -- its state holds one entry per such pair, late lines
    from old years included -- and each batch adds its new pairs to the counts
    per (station, year).
    """
    typed = weather.typed(line_stream(spark, landing, max_files_per_trigger))
    pairs = typed.where(F.col("VisibilityDistance") < below).select("WeatherStation", "ObservationDate")
    new_pairs = pairs.dropDuplicates(["WeatherStation", "ObservationDate"])
    deltas = new_pairs.select(
        "WeatherStation",
        F.year("ObservationDate").alias("ObsYear"),
        F.when(F.col("WeatherStation").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("CountWeatherStation"),
    )
    sink = versioned_sink(result, LOW_VISIBILITY_SCHEMA, sum_merge(["WeatherStation", "ObsYear"], ["CountWeatherStation"]))
    return deltas.writeStream.foreachBatch(sink).outputMode("append").option("checkpointLocation", checkpoint)


def low_visibility_available(spark: SparkSession, landing: str, result: str, checkpoint: str, **kw) -> DataFrame:
    """Process all new lines into the low-visibility result, then stop; returns the current result."""
    run_available(low_visibility_writer(spark, landing, result, checkpoint, **kw))
    return read_result(spark, result, LOW_VISIBILITY_SCHEMA).orderBy(F.desc("CountWeatherStation"))


KEYED_SCHEMA = T.StructType(WEATHER_TYPED.fields + [T.StructField("_line", T.StringType())])


def observation_upsert_writer(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """A stream writer merging arriving lines into the keyed observation table at ``table``.

    One row per (station, WBAN, date, hour); the row parsed from the greatest
    line text wins, so reloading overlapping files, in any order, never
    duplicates an observation.  The source line is kept in ``_line``.
    """
    rows = weather.keyed_observations(line_stream(spark, landing, max_files_per_trigger))
    sink = versioned_sink(table, KEYED_SCHEMA, best_merge(weather.OBSERVATION_KEY, ["_line"]))
    return rows.writeStream.foreachBatch(sink).outputMode("append").option("checkpointLocation", checkpoint)


def observation_upsert_available(spark: SparkSession, landing: str, table: str, checkpoint: str, **kw) -> DataFrame:
    """Merge all new lines into the keyed table, then stop; returns its 19 typed columns."""
    run_available(observation_upsert_writer(spark, landing, table, checkpoint, **kw))
    return read_result(spark, table, KEYED_SCHEMA).select(*WEATHER_TYPED.fieldNames())
