"""Bike-share trips: schema modes, de-duplication and usage statistics.

A trip exported twice appears as identical rows with the same ``trip_id``;
every statistic below counts each trip once.  Start and stop times are
``M/d/yyyy H:mm`` text without zero padding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.schemas import TRIPS, TRIPS_DDL
from fieldbook.session import read_table
from fieldbook.sources.files import read_csv

TIME_FORMAT = "M/d/yyyy H:mm"


def trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``bike_trips`` table."""
    return read_table(spark, tables_dir, "bike_trips")


def compare_schema_modes(spark: SparkSession, path: str) -> DataFrame:
    """Load one trip CSV (with header) under inferred, programmatic and DDL schemas.

    Returns ``mode, schema, row_count``: the schema text each mode produced and
    the number of data rows it read.  The three counts run as one job.
    """
    modes = {
        "inferred": read_csv(spark, path, None, header=True),
        "programmatic": read_csv(spark, path, TRIPS, header=True),
        "ddl": read_csv(spark, path, TRIPS_DDL, header=True),
    }
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(mode).alias("mode"), F.lit(df.schema.simpleString()).alias("schema"), "row_count"
        )
        for mode, df in modes.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dedupe(df: DataFrame) -> DataFrame:
    """One row per ``trip_id`` (repeated exports of a trip are identical rows)."""
    return df.distinct()


def daily_counts(df: DataFrame) -> DataFrame:
    """Trips and mean duration per start date; trips whose start time does not parse are left out.

    Trips are first collapsed per (date, trip id) -- partial aggregation removes
    repeated exports before the shuffle -- then counted per date.
    """
    day = F.to_date(F.try_to_timestamp(F.col("starttime"), F.lit(TIME_FORMAT)))
    per_trip = (
        df.withColumn("trip_date", day)
        .where(F.col("trip_date").isNotNull())
        .groupBy("trip_date", "trip_id")
        .agg(F.max("tripduration").alias("tripduration"))
    )
    return per_trip.groupBy("trip_date").agg(F.count("*").alias("trips"), F.avg("tripduration").alias("mean_duration"))


def station_usage(df: DataFrame) -> DataFrame:
    """Departures and arrivals per station id; a round trip counts once in each.

    Each trip emits one (station, departure, arrival) pair per end, and one
    aggregation sums them: no join between departures and arrivals.
    """
    trips = dedupe(df.select("trip_id", "from_station_id", "to_station_id"))
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("from_station_id").alias("station_id"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("to_station_id").alias("station_id"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        )
    )
    return ends.groupBy("station_id").agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))


def duration_by_usertype(df: DataFrame) -> DataFrame:
    """Trips, mean and sample standard deviation of duration per (usertype, gender)."""
    trips = dedupe(df.select("trip_id", "usertype", "gender", "tripduration"))
    return trips.groupBy("usertype", "gender").agg(
        F.count("*").alias("trips"),
        F.avg("tripduration").alias("mean_duration"),
        F.stddev_samp("tripduration").alias("stddev_duration"),
    )


def bike_idle_time(df: DataFrame) -> DataFrame:
    """Per bike and start date: trips, ride minutes and idle minutes between consecutive trips.

    Each trip counts once.  Ride minutes run from start to stop time; idle
    minutes add, for each trip after the first of the day, the time since the
    previous trip stopped (0 when they overlap).  Trips whose times do not
    parse are left out.  The window covers one bike's trips of one day, so its
    size is bounded by a day's riding, not by the table.
    """
    from pyspark.sql import Window

    start = F.try_to_timestamp(F.col("starttime"), F.lit(TIME_FORMAT))
    stop = F.try_to_timestamp(F.col("stoptime"), F.lit(TIME_FORMAT))
    trips = (
        dedupe(df.select("trip_id", "bikeid", "starttime", "stoptime"))
        .select("trip_id", "bikeid", start.alias("_start"), stop.alias("_stop"))
        .where(F.col("_start").isNotNull() & F.col("_stop").isNotNull())
        .withColumn("trip_date", F.to_date("_start"))
    )
    w = Window.partitionBy("bikeid", "trip_date").orderBy("_start", "trip_id")
    prev_stop = F.lag("_stop").over(w)
    idle = F.greatest(F.lit(0), (F.unix_seconds(F.col("_start")) - F.unix_seconds(prev_stop)) / 60)
    ride = (F.unix_seconds(F.col("_stop")) - F.unix_seconds(F.col("_start"))) / 60
    steps = trips.withColumns({"_idle": idle, "_ride": ride})
    return steps.groupBy("bikeid", "trip_date").agg(
        F.count("*").alias("trips"),
        F.sum("_ride").cast("double").alias("ride_minutes"),
        F.coalesce(F.sum("_idle"), F.lit(0.0)).cast("double").alias("idle_minutes"),
    )


def bike_relocations(df: DataFrame) -> DataFrame:
    """Per station, how often bikes were carried away from it and brought to it between trips.

    A bike was moved if a trip starts elsewhere than its previous trip ended.  Each trip counts once;
    trips whose start time does not parse are left out.  Trips are put in order within each
    day of a bike, and then only the first and last stations of its days are.
    """
    from pyspark.sql import Window

    start = F.try_to_timestamp(F.col("starttime"), F.lit(TIME_FORMAT))
    trips = dedupe(df.select("trip_id", "bikeid", "starttime", "from_station_id", "to_station_id")).withColumn("start", start).where("start is not null")
    trips = trips.select("bikeid", F.to_date("start").alias("day"), F.struct("start", "trip_id").alias("order"), F.col("from_station_id").alias("here"), F.col("to_station_id").alias("end"))
    within = trips.withColumn("before", F.lag("end").over(Window.partitionBy("bikeid", "day").orderBy("order")))
    days = trips.groupBy("bikeid", "day").agg(F.min_by("here", "order").alias("here"), F.max_by("end", "order").alias("end"))
    between = days.withColumn("before", F.lag("end").over(Window.partitionBy("bikeid").orderBy("day")))
    moves = within.select("before", "here").union(between.select("before", "here")).where("before != here")
    ends = F.array(F.struct(F.col("before").alias("station_id"), F.lit(1).alias("out")), F.struct(F.col("here").alias("station_id"), F.lit(0).alias("out")))
    return moves.select(F.inline(ends)).groupBy("station_id").agg(F.sum("out").alias("moved_out"), F.sum(1 - F.col("out")).alias("moved_in"))


def daily_peak(df: DataFrame) -> DataFrame:
    """Per calendar day, the most trips under way at once and the first minute (HH:mm) with that number.

    A trip is under way from its start minute up to, but not including, its stop minute, past
    midnight too.  Each trip counts once; trips whose times do not parse, or that do not
    stop after their start, are left out.  Starts and stops are summed per minute first, so the
    running number of a day covers at most 1,440 rows however many trips there are.
    """
    from pyspark.sql import Window

    # Read as UTC, so that minutes are counted alike whatever the session's time zone and its clock changes.
    minute = lambda c: F.unix_seconds(F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(f"{TIME_FORMAT} Z"))) / 60
    trips = dedupe(df.select("trip_id", "starttime", "stoptime")).select(
        minute("starttime").cast("bigint").alias("start"), minute("stoptime").cast("bigint").alias("stop")
    )
    days = F.sequence(F.floor(F.col("start") / 1440), F.floor((F.col("stop") - 1) / 1440))
    parts = trips.where("start < stop").withColumn("day", F.explode(days))
    begin = F.greatest(F.col("start") - F.col("day") * 1440, F.lit(0))
    changes = F.array(F.struct(begin.alias("minute"), F.lit(1).alias("change")), F.struct((F.col("stop") - F.col("day") * 1440).alias("minute"), F.lit(-1).alias("change")))
    per_minute = parts.select("day", F.inline(changes)).where("minute < 1440").groupBy("day", "minute").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    top = per_minute.withColumn("trips", running).groupBy("day").agg(F.max(F.struct("trips", (-F.col("minute")).alias("before"))).alias("top"))
    at = -F.col("top.before")
    return top.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("top.trips").alias("peak"),
        F.format_string("%02d:%02d", F.floor(at / 60), at % 60).alias("peak_time"),
    )


def run_daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bikes on the road at once on each day of the trips table, and when."""
    return daily_peak(trips_table(spark, tables_dir))


def run_bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes carried away from and brought to each station."""
    return bike_relocations(trips_table(spark, tables_dir))


def run_bike_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride and idle minutes per bike and day."""
    return bike_idle_time(trips_table(spark, tables_dir))


def run_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip."""
    return dedupe(trips_table(spark, tables_dir))


def run_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per start date."""
    return daily_counts(trips_table(spark, tables_dir))


def run_station_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per station."""
    return station_usage(trips_table(spark, tables_dir))


def run_duration_by_usertype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip duration statistics per rider type and gender."""
    return duration_by_usertype(trips_table(spark, tables_dir))
