"""Device readings as a stream: hourly country windows and first low-battery alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.schemas import IOT_READINGS
from fieldbook.streaming.results import best_merge, read_result, run_available, sum_merge, versioned_sink

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("battery_level", T.LongType()),
        T.StructField("alert_time", T.TimestampType()),
    ]
)


def reading_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Device readings from Parquet files appearing in ``landing``, with ``event_time`` (UTC) from epoch ms."""
    reader = spark.readStream.schema(IOT_READINGS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).withColumn("event_time", F.timestamp_millis("timestamp"))


HOURLY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("cn", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("temp_sum", T.LongType()),
        T.StructField("temp_n", T.LongType()),
        T.StructField("co2_sum", T.LongType()),
        T.StructField("co2_n", T.LongType()),
    ]
)

_HOUR_KEY = ["cn", "window_start", "window_end"]
_TOTALS = ["readings", "temp_sum", "temp_n", "co2_sum", "co2_n"]


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Per country and UTC hour window: readings, and sums and counts of temperature and CO2."""
    return (
        readings.groupBy("cn", F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("temp").alias("temp_sum"),
            F.count("temp").alias("temp_n"),
            F.sum("c02_level").alias("co2_sum"),
            F.count("c02_level").alias("co2_n"),
        )
        .select("cn", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *_TOTALS)
    )


def hourly_writer(
    spark: SparkSession, landing: str, result: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """A stream writer keeping per-country hourly counts and means at ``result``.

    Each micro-batch is aggregated into hour windows and its counts and sums
    are added to the stored totals, so a reading counts in its own hour however
    late it arrives -- no watermark has to guess the lateness -- and the totals
    table, one row per country and hour, is the only state.
    """
    readings = reading_stream(spark, landing, max_files_per_trigger)
    sink = versioned_sink(result, HOURLY_TOTALS_SCHEMA, sum_merge(_HOUR_KEY, _TOTALS))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sink(hourly_totals(batch), batch_id)

    return readings.writeStream.foreachBatch(add_batch).outputMode("append").option("checkpointLocation", checkpoint)


def read_hourly(spark: SparkSession, result: str) -> DataFrame:
    """Current hourly table: ``cn, window_start, window_end, readings, avg_temp, avg_co2``."""
    totals = read_result(spark, result, HOURLY_TOTALS_SCHEMA)
    return totals.select(
        *_HOUR_KEY,
        "readings",
        F.try_divide(F.col("temp_sum").cast("double"), F.col("temp_n")).alias("avg_temp"),
        F.try_divide(F.col("co2_sum").cast("double"), F.col("co2_n")).alias("avg_co2"),
    )


def hourly_available(spark: SparkSession, landing: str, result: str, checkpoint: str, **kw) -> DataFrame:
    """Process all new readings into the hourly table, then stop; returns the current table."""
    run_available(hourly_writer(spark, landing, result, checkpoint, **kw))
    return read_hourly(spark, result)


def alert_writer(
    spark: SparkSession, landing: str, result: str, checkpoint: str, below: int = 3, max_files_per_trigger: int | None = None
):
    """A stream writer keeping one alert per device: its earliest low reading (ties: lowest level).

    The alert table itself is the state: each batch's low readings are merged
    with it, keeping the earliest per device, so a late reading that is earlier
    than the alert corrects it and repeats never add a second alert.
    """
    low = reading_stream(spark, landing, max_files_per_trigger).where(F.col("battery_level") < below)
    alerts = low.select(
        "device_id", "device_name", "battery_level", F.col("event_time").alias("alert_time")
    )
    earliest = best_merge(["device_id"], [F.negative(F.unix_micros("alert_time")), F.negative("battery_level")])
    sink = versioned_sink(result, ALERT_SCHEMA, earliest)
    return alerts.writeStream.foreachBatch(sink).outputMode("append").option("checkpointLocation", checkpoint)


def alerts_available(spark: SparkSession, landing: str, result: str, checkpoint: str, **kw) -> DataFrame:
    """Process all new readings into the alert table, then stop; returns the alerts."""
    run_available(alert_writer(spark, landing, result, checkpoint, **kw))
    return read_result(spark, result, ALERT_SCHEMA)


def device_state_writer(
    spark: SparkSession, landing: str, result: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """A stream writer keeping the current reading of every device at ``result``.

    Each batch is merged into the stored state keyed by ``device_id``; the
    newest timestamp wins (then the greatest readings), so late or repeated
    readings never replace a newer one and the state does not depend on batch
    boundaries.
    """
    from fieldbook.plans.iot import LATEST_ORDER

    readings = reading_stream(spark, landing, max_files_per_trigger).select(*IOT_READINGS.fieldNames())
    sink = versioned_sink(result, IOT_READINGS, best_merge(["device_id"], LATEST_ORDER))
    return readings.writeStream.foreachBatch(sink).outputMode("append").option("checkpointLocation", checkpoint)


def device_state_available(spark: SparkSession, landing: str, result: str, checkpoint: str, **kw) -> DataFrame:
    """Process all new readings into the device state, then stop; returns the state table."""
    run_available(device_state_writer(spark, landing, result, checkpoint, **kw))
    return read_result(spark, result, IOT_READINGS)
