"""IoT device telemetry: battery alerts, country averages, ranges and device state.

Readings arrive as JSON Lines.  ``temp`` is taken as given whatever its
``scale``, as the published reports do; ``c02_level`` (spelt with a zero) is the
CO2 reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.merge import latest_per_key, upsert
from fieldbook.schemas import IOT_COLUMNS
from fieldbook.session import read_table, scratch_path
from fieldbook.sources.files import read_json

# Accuracy of the CO2 quantile sketches: rank error at most n/1000.
QUANTILE_ACCURACY = 1000

# Order deciding a device's current reading: newest timestamp, then the greatest readings.
LATEST_ORDER = ["timestamp", "temp", "humidity", "battery_level", "c02_level", "lcd"]

EARTH_RADIUS_KM = 6371


def read_readings_json(spark: SparkSession, path: str) -> DataFrame:
    """Read device readings from JSON Lines with inferred types (integers become bigint)."""
    return read_json(spark, path)


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``iot_readings`` table."""
    return read_table(spark, tables_dir, "iot_readings")


def low_battery(df: DataFrame, threshold: int = 3) -> DataFrame:
    """Readings whose battery level is below ``threshold``: device name and level."""
    return df.where(F.col("battery_level") < threshold).select("device_name", "battery_level")


def co2_by_country(df: DataFrame) -> DataFrame:
    """Mean CO2 level per country (NULL country its own group), highest first."""
    return df.groupBy("cn").agg(F.avg("c02_level").alias("av_co2_level")).orderBy(F.desc("av_co2_level"))


def sensor_ranges(df: DataFrame) -> DataFrame:
    """One row with the minimum and maximum of temperature, battery level, CO2 and humidity."""
    measures = [("temp", "temperature"), ("battery_level", "batteryLevel"), ("c02_level", "co2"), ("humidity", "humidity")]
    aggs = []
    for column, label in measures:
        aggs += [F.min(column).alias(f"min_{label}"), F.max(column).alias(f"max_{label}")]
    return df.agg(*aggs)


def country_averages(df: DataFrame) -> DataFrame:
    """Mean temperature, CO2 and humidity per country; warmest first, then by country."""
    return (
        df.groupBy("cn")
        .agg(
            F.avg("temp").alias("av_temperature"),
            F.avg("c02_level").alias("av_co2_level"),
            F.avg("humidity").alias("av_humidity"),
        )
        .orderBy(F.desc("av_temperature"), F.asc("cn"))
    )


def co2_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Readings and approximate CO2 quartiles per country, from one quantile sketch per country."""
    q = F.percentile_approx("c02_level", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("cn").agg(F.count("*").alias("readings"), q.alias("_q")).select(
        "cn", "readings", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    )


def dedupe_readings(df: DataFrame) -> DataFrame:
    """Distinct readings over all 15 columns (NULLs equal to NULLs)."""
    return df.select(*IOT_COLUMNS).distinct()


def device_latest(df: DataFrame) -> DataFrame:
    """One row per device: its newest reading (ties by the greatest readings, NULL lowest)."""
    return latest_per_key(df.select(*IOT_COLUMNS), ["device_id"], LATEST_ORDER)


def upsert_device_state(spark: SparkSession, table_root: str, readings: DataFrame) -> DataFrame:
    """Merge ``readings`` into the current-state table at ``table_root``; a late reading never replaces a newer one."""
    return upsert(spark, table_root, readings.select(*IOT_COLUMNS), ["device_id"], LATEST_ORDER)


def device_gaps(df: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per device: readings, first and last reading time, and the longest silence between readings.

    Two levels, so no device's readings are ever ordered in one task: readings
    are cut into time buckets of ``bucket_ms`` per device, gaps inside a bucket
    come from a window over that bucket only, and each bucket is summarised
    (first, last, widest inner gap).  A second window over the bucket summaries
    -- one row per active bucket -- adds the gaps across bucket borders.
    ``silence_start`` is the time of the reading that starts the longest
    silence (the earliest on ties); NULL when a device has one reading.
    """
    from pyspark.sql import Window

    ts = F.col("timestamp")
    rows = df.where(ts.isNotNull()).select("device_id", ts, F.floor(ts / bucket_ms).alias("_bucket"))
    inner = F.lag(ts).over(Window.partitionBy("device_id", "_bucket").orderBy(ts))
    steps = rows.withColumn("_prev", inner)
    gap_struct = F.struct((ts - F.col("_prev")).alias("gap"), (-F.col("_prev")).alias("neg_start"))
    buckets = steps.groupBy("device_id", "_bucket").agg(
        F.count("*").alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max(gap_struct).alias("_inner")
    )
    prev_last = F.lag("_last").over(Window.partitionBy("device_id").orderBy("_bucket"))
    across = F.struct((F.col("_first") - prev_last).alias("gap"), (-prev_last).alias("neg_start"))
    best = F.greatest(F.col("_inner"), across)
    per_bucket = buckets.withColumn("_best", best)
    agg = per_bucket.groupBy("device_id").agg(
        F.sum("_n").cast("bigint").alias("readings"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_best").alias("_best"),
    )
    gap = F.coalesce(F.col("_best.gap"), F.lit(0)).cast("bigint")
    return agg.select(
        "device_id",
        "readings",
        F.timestamp_millis("_first").alias("first_reading"),
        F.timestamp_millis("_last").alias("last_reading"),
        gap.alias("longest_silence_ms"),
        F.when(F.col("_best.gap").isNotNull(), F.timestamp_millis(-F.col("_best.neg_start"))).alias("silence_start"),
    )


def country_daily_battery(df: DataFrame, below: int = 3) -> DataFrame:
    """Per country (NULL its own group) and UTC day of the reading: readings and the share with a low battery."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400_000).cast("int"))
    low = (F.col("battery_level") < below).cast("int")
    return (
        df.where(F.col("timestamp").isNotNull())
        .groupBy("cn", day.alias("day"))
        .agg(F.count("*").alias("readings"), F.avg(low).alias("low_battery_share"))
    )


def near_devices(df: DataFrame, km: float = 100.0) -> DataFrame:
    """Pairs of devices at most ``km`` kilometres apart: device_a, the smaller id, device_b and km.

    A device stands where its newest reading was taken (ties: greatest latitude, then longitude).
    Impossible positions are left out.  Devices are put into cubes of side ``km`` in space, not into
    cells of the map, and meet only devices of neighbouring cubes: the date line and the poles
    need no rules of their own.
    """
    newest = df.groupBy("device_id").agg(F.max(F.struct("timestamp", "latitude", "longitude")).alias("at"))
    placed = newest.select("device_id", "at.latitude", "at.longitude").where("abs(latitude) <= 90 and abs(longitude) <= 180")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = placed.select("device_id", lat.alias("lat"), lon.alias("lon"), *[F.floor(v * EARTH_RADIUS_KM / km).alias(k) for k, v in axes.items()])
    around = cubes.withColumnsRenamed({"device_id": "device_b", "lat": "lat_b", "lon": "lon_b"})
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat", "lat_b") + F.cos("lat") * F.cos("lat_b") * half("lon", "lon_b")
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    pairs = cubes.withColumnRenamed("device_id", "device_a").join(around, [*axes]).where("device_a < device_b")
    return pairs.select("device_a", "device_b", distance.alias("km")).where(F.col("km") <= km)


# ---------------------------------------------------------------------------
# Jobs over the input tables


def run_co2_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per country, highest first."""
    return co2_by_country(readings_table(spark, tables_dir))


def run_sensor_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of each sensor over all readings."""
    return sensor_ranges(readings_table(spark, tables_dir))


def run_country_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature, CO2 and humidity per country, warmest first."""
    return country_averages(readings_table(spark, tables_dir))


def run_co2_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate CO2 quartiles per country."""
    return co2_quantiles(readings_table(spark, tables_dir))


def run_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with exact repeats removed."""
    return dedupe_readings(readings_table(spark, tables_dir))


def run_device_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table: newest reading per device, merged as an upsert."""
    return upsert_device_state(spark, scratch_path(spark, "iot_device_state"), readings_table(spark, tables_dir))


def run_device_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest silence between readings per device."""
    return device_gaps(readings_table(spark, tables_dir))


def run_country_daily_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and low-battery share per country and UTC day."""
    return country_daily_battery(readings_table(spark, tables_dir))


def run_near_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of devices within 100 km of each other."""
    return near_devices(readings_table(spark, tables_dir))
