"""Climate analyses over the typed weather observations: area means and filled gaps.

Both take the table that :func:`fieldbook.plans.weather.typed` returns.  An air temperature
is known if it is neither NULL (unreadable, or cut off by the line's end) nor the code 999.9.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fieldbook.plans.weather import SENTINELS, STATION, observations, valid_temperature
from fieldbook.schemas import WEATHER_COLUMNS
from fieldbook.session import scratch_path

BOX_DEGREES = 5
#: Known temperatures from this day of the month on are not learned from but used to judge the estimates.
TEST_DAY = 25


# ---------------------------------------------------------------------------
# Anomalies by area


def global_anomaly(df: DataFrame, box: int = BOX_DEGREES) -> DataFrame:
    """Mean air temperature anomaly of all sites per year and month, weighted by area.

    A site is a (latitude, longitude).  Its anomaly is its monthly mean less the mean of its monthly
    means of that calendar month over all years; a single year gives none.  Anomalies are averaged
    in boxes of ``box`` by ``box`` degrees and the boxes weighted by the cosine of their middle latitude,
    so that crowded regions do not count more than their area.  A box includes its southern and
    western edges.

    Readings are reduced to one row per site and month before anything else, so a site with
    very many readings is no heavier than others in later steps.
    """
    month = [F.year("ObservationDate").alias("Year"), F.month("ObservationDate").alias("Month")]
    on_earth = F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180) & (F.col("Latitude") < 90) & (F.col("Longitude") < 180)
    known = df.where(F.col("ObservationDate").isNotNull() & valid_temperature().isNotNull() & on_earth)
    means = known.groupBy("Latitude", "Longitude", *month).agg(F.avg("AirTemperature").alias("mean"))
    years = Window.partitionBy("Latitude", "Longitude", "Month")
    anomalies = means.select("*", F.count("*").over(years).alias("years"), F.avg("mean").over(years).alias("norm")).where("years > 1")
    south, west = ((F.floor(F.col(c) / box) * box).alias(n) for c, n in (("Latitude", "south"), ("Longitude", "west")))
    boxes = anomalies.groupBy("Year", "Month", south, west).agg(F.count("*").alias("sites"), F.avg(F.col("mean") - F.col("norm")).alias("anomaly"))
    weight = F.cos(F.radians(F.col("south") + box / 2))
    return boxes.groupBy("Year", "Month").agg(
        F.sum("sites").alias("sites"), F.count("*").alias("boxes"), (F.sum(weight * F.col("anomaly")) / F.sum(weight)).alias("anomaly")
    )


def dewpoint_spread(df: DataFrame) -> DataFrame:
    """Per station and calendar month, the readings with both values known and how far the dew point lies below the temperature.

    The typed dew point is in tenths of a degree.
    """
    dew_point = F.when(F.col("DewPoint") != SENTINELS["DewPoint"], F.col("DewPoint").cast("double") / 10)
    spread = df.select(*STATION, F.month("ObservationDate").alias("Month"), (valid_temperature() - dew_point).alias("spread"))
    known = spread.where("Month is not null and spread is not null")
    return known.groupBy(*STATION, "Month").agg(F.count("*").alias("readings"), F.avg("spread").alias("mean_spread"))


@F.pandas_udf(DoubleType())
def median_slope(times: pd.Series, values: pd.Series) -> pd.Series:
    """The median of the slopes between all pairs of points, for each row's arrays of times and values."""

    def one(t: np.ndarray, v: np.ndarray) -> float:
        a, b = np.triu_indices(len(t), 1)
        return float(np.median((v[b] - v[a]) / (t[b] - t[a])))

    return pd.Series([one(t, v) for t, v in zip(times, values)], dtype="float64")


def station_trends(df: DataFrame) -> DataFrame:
    """Per station, the months with an anomaly and their trend in degrees per decade.

    An anomaly is a monthly mean less the mean of that calendar month over all years; a single year gives
    none.  The trend is the median slope between all pairs of months (Theil-Sen), which neither gaps
    nor outliers distort.  Readings are reduced to one row per station and month first, so
    that even a century of readings leaves a station 1,200 points.
    """
    month = [F.year("ObservationDate").alias("Year"), F.month("ObservationDate").alias("Month")]
    known = df.where(F.col("ObservationDate").isNotNull() & valid_temperature().isNotNull())
    means = known.groupBy(*STATION, *month).agg(F.avg("AirTemperature").alias("mean"))
    years = Window.partitionBy(*STATION, "Month")
    anomalies = means.select("*", F.count("*").over(years).alias("years"), F.avg("mean").over(years).alias("norm")).where("years > 1")
    point = F.struct((F.col("Year") * 12 + F.col("Month")).cast("double").alias("month"), (F.col("mean") - F.col("norm")).alias("anomaly"))
    points = anomalies.groupBy(*STATION).agg(F.sort_array(F.collect_list(point)).alias("points"))
    per_month = median_slope(F.col("points.month"), F.col("points.anomaly"))
    return points.select(*STATION, F.size("points").cast("bigint").alias("months"), (per_month * 120).alias("trend"))


# ---------------------------------------------------------------------------
# Filling missing temperatures


def temperature_features() -> dict[str, Column]:
    """What the estimates are computed from: place, season, hour and dew point, never the temperature itself.

    A missing value enters as 0 beside a flag, so that rows without it have weights of their own.
    """
    known = lambda name: F.col(name).isNotNull() & (F.col(name) != SENTINELS[name])
    value = lambda name: F.when(known(name), F.col(name).cast("double")).otherwise(0.0)
    flag = lambda name: known(name).cast("double")
    turn = 2 * math.pi * F.dayofyear("ObservationDate") / 365.25
    hour = 2 * math.pi * F.floor(F.coalesce(F.col("ObservationHour"), F.lit(0)) / 100) / 24
    latitude = value("Latitude") / 90
    features = {
        "latitude_known": flag("Latitude"),
        "latitude": latitude,
        "latitude_squared": latitude * latitude,
        "distance_from_equator": F.abs(latitude),
        "season_sin": F.sin(turn),
        "season_cos": F.cos(turn),
        "latitude_season_sin": latitude * F.sin(turn),
        "latitude_season_cos": latitude * F.cos(turn),
        "hour_sin": F.sin(hour),
        "hour_cos": F.cos(hour),
        "elevation": value("Elevation") / 1000,
        "decade": (F.year("ObservationDate") - 1930) / 10,
    }
    # The dew point is stored in tenths.  Where it is known, place and season say less.
    beside = ("distance_from_equator", "latitude_squared", "season_cos", "latitude_season_sin", "latitude_season_cos", "hour_sin", "hour_cos")
    with_dew_point = {f"dew_point_{name}": features[name] * flag("DewPoint") for name in beside}
    return features | {"dew_point_known": flag("DewPoint"), "dew_point": value("DewPoint") / 10} | with_dew_point


def fit_temperature(df: DataFrame) -> Column | None:
    """Learn a linear model of the known temperatures before ``TEST_DAY`` and return it as a column expression.

    The least-squares sums are gathered in one pass over all training rows.  None without training rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    features = temperature_features()
    rows = df.where(valid_temperature().isNotNull() & (F.dayofmonth("ObservationDate") < TEST_DAY))
    rows = rows.select(F.col("AirTemperature").alias("label"), *[c.alias(n) for n, c in features.items()])
    if rows.isEmpty():
        return None
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = LinearRegression(solver="normal", regParam=1e-6).fit(assembled)
    terms = [float(w) * c for w, c in zip(model.coefficients, features.values())]
    return reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))


def fill_temperature(df: DataFrame, path: str) -> DataFrame:
    """Write the dated observations with missing air temperatures estimated, and read them back.

    Adds ``TemperatureEstimate``, the model's value for every row, and ``IsEstimate``, true where
    AirTemperature was missing and now holds that value.  Known temperatures are unchanged.
    Without any known temperature to learn from, the missing ones become NULL.
    """
    dated = df.where(F.col("ObservationDate").isNotNull())
    model = fit_temperature(dated)
    estimate = F.lit(None).cast("double") if model is None else model
    missing = valid_temperature().isNull()
    filled = dated.select(*WEATHER_COLUMNS, estimate.alias("TemperatureEstimate"), missing.alias("IsEstimate"))
    filled = filled.withColumn("AirTemperature", F.when(F.col("IsEstimate"), F.col("TemperatureEstimate")).otherwise(F.col("AirTemperature")))
    filled.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(filled.schema).parquet(path)


def fill_report(filled: DataFrame) -> DataFrame:
    """How good the estimates of a filled table are on known temperatures that the model never saw.

    One row: train_rows, test_rows, filled_rows, rmse of the estimates in degrees, and plain_rmse, the
    error of always guessing the mean of the training rows.  Both errors are NULL without training or test rows.
    """
    known, test = ~F.col("IsEstimate"), F.dayofmonth("ObservationDate") >= TEST_DAY
    value = lambda which: F.when(which, F.col("AirTemperature"))
    error = F.when(known & test, F.col("AirTemperature") - F.col("TemperatureEstimate"))
    off = F.avg(value(known & test)) - F.avg(value(known & ~test))
    return filled.agg(
        F.count(value(known & ~test)).alias("train_rows"),
        F.count(value(known & test)).alias("test_rows"),
        F.count_if("IsEstimate").alias("filled_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.var_pop(value(known & test)) + off * off).alias("plain_rmse"),
    )


# ---------------------------------------------------------------------------
# Jobs over the input tables


def run_global_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature anomaly of all stations, averaged by area."""
    return global_anomaly(observations(spark, tables_dir))


def run_dewpoint_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean difference between temperature and dew point per station and calendar month."""
    return dewpoint_spread(observations(spark, tables_dir))


def run_station_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each station warms or cools, in degrees per decade."""
    return station_trends(observations(spark, tables_dir))


def run_temperature_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the observations with missing temperatures estimated; returns how good the estimates are."""
    return fill_report(fill_temperature(observations(spark, tables_dir), scratch_path(spark, "filled-temperatures")))
