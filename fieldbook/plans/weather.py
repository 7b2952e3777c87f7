"""Weather observations: fixed-width ingest, exports and climate statistics.

Raw records are fixed-width text lines, one hourly observation each, with a
free-form tail that is ignored.  :data:`LAYOUT` describes the 19 typed fields;
:func:`typed` turns a table of lines into the typed observation table with a
single projection, and every analysis below takes that typed table.

Missing readings are in-band all-nines codes, not NULLs.  Each query states
whether it keeps them as values (as the historical answers do) or removes them.

Functions named ``run_*`` are complete jobs: they take a session and the folder
holding the input tables (``weather_lines.parquet``) and return a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions.fixed_width import Field, field_column, parse_fixed_width
from fieldbook.functions.stats import lower_median, rank_accuracy
from fieldbook.functions.text import is_signed_integer, lenient_date, not_blank
from fieldbook.operators.merge import upsert_parts
from fieldbook.operators.sinks import Target, export, read_back, write
from fieldbook.operators.topk import top_k_per_group
from fieldbook.schemas import WEATHER_COLUMNS, WEATHER_TYPED
from fieldbook.session import read_table, scratch_path
from fieldbook.sources.files import read_csv, read_json, read_lines

# The fixed-width record layout: name, 1-based start, length, kind, divisor.
# Coordinates are in thousandths of a degree, air temperature and pressure in
# tenths; the dew point is kept unscaled.  The visibility quality code is read
# at position 86.
LAYOUT = [
    Field("WeatherStation", 5, 6, "text"),
    Field("WBAN", 11, 5, "text"),
    Field("ObservationDate", 16, 8, "date", fmt="yyyyMMdd"),
    Field("ObservationHour", 24, 4, "int"),
    Field("Latitude", 29, 6, "double", scale=1000),
    Field("Longitude", 35, 7, "double", scale=1000),
    Field("Elevation", 47, 5, "int"),
    Field("WindDirection", 61, 3, "int"),
    Field("WDQualityCode", 64, 1, "int"),
    Field("SkyCeilingHeight", 71, 5, "int"),
    Field("SCQualityCode", 76, 1, "int"),
    Field("VisibilityDistance", 79, 6, "int"),
    Field("VDQualityCode", 86, 1, "int"),
    Field("AirTemperature", 88, 5, "double", scale=10),
    Field("ATQualityCode", 93, 1, "int"),
    Field("DewPoint", 94, 5, "float"),
    Field("DPQualityCode", 99, 1, "int"),
    Field("AtmosphericPressure", 100, 5, "double", scale=10),
    Field("APQualityCode", 105, 1, "int"),
]

# Characters of a record that the layout uses; the rest is the ignored tail.
RECORD_LENGTH = 105

# All-nines missing-value codes of the typed measurements.
SENTINELS = {
    "Latitude": 99.999,
    "Longitude": 999.999,
    "Elevation": 9999,
    "WindDirection": 999,
    "SkyCeilingHeight": 99999,
    "VisibilityDistance": 999999,
    "AirTemperature": 999.9,
    "DewPoint": 9999.0,
    "AtmosphericPressure": 9999.9,
}

# Missing-value codes of the station id and the air temperature used by the
# historical yearly-maximum answer.
UNKNOWN_STATION = 999999
MISSING_TEMPERATURE = 999.9

# Positions of the quality-code character of each measured field.
QUALITY_CODE_POSITIONS = [
    ("WindDirection", 64),
    ("SkyCeilingHeight", 76),
    ("VisibilityDistance", 86),
    ("AirTemperature", 93),
    ("DewPoint", 99),
    ("AtmosphericPressure", 105),
]

# Numeric fields that must hold an optionally signed integer for a line to be well formed.
VALIDATED_NUMBERS = [
    "ObservationHour",
    "Latitude",
    "Longitude",
    "Elevation",
    "WindDirection",
    "SkyCeilingHeight",
    "VisibilityDistance",
    "AirTemperature",
    "DewPoint",
    "AtmosphericPressure",
]

STATION = ["WeatherStation", "WBAN"]


# ---------------------------------------------------------------------------
# Ingest


def typed(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed observations from a table of raw lines: one row per non-blank line.

    Fields beyond a short line's end, text that is not a number and impossible
    dates become NULL; the row stays.  Sentinels stay as values.  One projection
    over the lines: no shuffle, no Python.
    """
    return parse_fixed_width(lines.where(not_blank(F.col(column))), LAYOUT, column)


def read_raw(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw weather lines from text files (any number of decade folders), blank lines dropped."""
    return read_lines(spark, paths)


def ingest(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Typed observations of every raw text file in ``paths``."""
    return typed(read_raw(spark, paths))


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines stored as the ``weather_lines`` table (one ``value`` per line)."""
    return read_table(spark, tables_dir, "weather_lines").select("value")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations of the ``weather_lines`` table."""
    return typed(lines_table(spark, tables_dir))


def write_typed(df: DataFrame, path: str) -> DataFrame:
    """Write the typed table as Parquet at ``path``, replacing it, and read it back."""
    write(df, path, "parquet", mode="overwrite")
    return df.sparkSession.read.schema(WEATHER_TYPED).parquet(path)


# ---------------------------------------------------------------------------
# Historical answers


def february(df: DataFrame, month: int = 2) -> DataFrame:
    """Rows whose observation month is ``month``; NULL dates never qualify."""
    return df.where(F.month("ObservationDate") == month)


def low_visibility_days(df: DataFrame, below: int = 200) -> DataFrame:
    """Per station and year, the number of distinct days with any visibility below ``below``.

    Distinct (station, date) pairs first, then a count of the station column per
    (station, year): a NULL date forms a NULL-year group counting one per
    station and a NULL station counts zero.  Station 999999 is one station.
    Ordered by the count, descending.  Repeated lines change nothing.

    Both aggregations are partial-first, so the shuffles carry de-duplicated
    pairs and per-task counts, never raw rows; station 999999, however hot,
    contributes at most one pair per day.
    """
    pairs = df.where(F.col("VisibilityDistance") < below).select("WeatherStation", "ObservationDate").distinct()
    counts = pairs.groupBy("WeatherStation", F.year("ObservationDate").alias("ObsYear")).agg(
        F.count("WeatherStation").alias("CountWeatherStation")
    )
    return counts.orderBy(F.desc("CountWeatherStation"))


# The low-visibility question as SQL text over a temporary view: distinct
# (station, date) pairs in a derived table, then a count per station and year.
LOW_VISIBILITY_DAYS_SQL = """
SELECT WeatherStation, year(ObservationDate) AS ObsYear, count(WeatherStation) AS CountWeatherStation
FROM (
  SELECT DISTINCT WeatherStation, ObservationDate
  FROM {view}
  WHERE VisibilityDistance < :below
) AS low_visibility
GROUP BY WeatherStation, year(ObservationDate)
ORDER BY CountWeatherStation DESC
"""


def low_visibility_days_sql(df: DataFrame, below: int = 200, view: str = "weather_observations") -> DataFrame:
    """:func:`low_visibility_days` written as SQL text over temporary view ``view``.

    The threshold is a named parameter, not pasted into the text.  Catalyst
    plans both forms alike.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(LOW_VISIBILITY_DAYS_SQL.format(view=view), args={"below": below})


def month_count(df: DataFrame, month: int = 2) -> DataFrame:
    """February records per year, sentinel readings included; year descending."""
    return (
        february(df, month)
        .groupBy(F.year("ObservationDate").alias("Year"))
        .agg(F.count("*").alias("NoOfRecords"))
        .orderBy(F.desc("Year"))
    )


def _plausible_temperature(df: DataFrame, month: int) -> DataFrame:
    t = F.col("AirTemperature")
    return february(df, month).where((t > -999) & (t < 999))


def month_avg(df: DataFrame, month: int = 2) -> DataFrame:
    """Mean February temperature per year over -999 < t < 999 (drops 999.9 and NULL); year descending."""
    return (
        _plausible_temperature(df, month)
        .groupBy(F.year("ObservationDate").alias("Year"))
        .agg(F.avg("AirTemperature").alias("AvgAirTemperature"))
        .orderBy(F.desc("Year"))
    )


def month_stddev(df: DataFrame, month: int = 2) -> DataFrame:
    """Sample standard deviation of the rows of :func:`month_avg`; NULL for one row; year descending."""
    return (
        _plausible_temperature(df, month)
        .groupBy(F.year("ObservationDate").alias("Year"))
        .agg(F.stddev_samp("AirTemperature").alias("Standard_deviation"))
        .orderBy(F.desc("Year"))
    )


def station_avg(df: DataFrame, month: int = 2) -> DataFrame:
    """Mean February temperature per station over all years, the 999.9 sentinel counted as a value."""
    return february(df, month).groupBy("WeatherStation").agg(F.avg("AirTemperature").alias("AverageTemperature"))


def month_median(df: DataFrame, month: int = 2) -> DataFrame:
    """Median February temperature per year, sentinels included: the value at rank ceil(n/2).

    Exact for any number of rows; the state per year is one counter per distinct temperature.
    """
    return (
        february(df, month)
        .where(F.col("AirTemperature").isNotNull())
        .groupBy(F.year("ObservationDate").alias("Year"))
        .agg(lower_median("AirTemperature").alias("Median_Air_Temp"))
    )


def yearly_max(df: DataFrame) -> DataFrame:
    """Per year, the greatest station id (text order) and the greatest temperature.

    Keeps rows whose station id, read as an integer, is not 999999 -- ids that
    are not integers drop out -- and whose temperature is neither NULL nor
    999.9.  The two maxima are independent.  NULL dates form one NULL-year
    group.  Ordered by the temperature, ascending.
    """
    station_number = F.col("WeatherStation").try_cast("int")
    t = F.col("AirTemperature")
    kept = df.where((station_number != UNKNOWN_STATION) & t.isNotNull() & (t != MISSING_TEMPERATURE))
    return (
        kept.groupBy(F.year("ObservationDate").alias("Year"))
        .agg(F.max("WeatherStation").alias("MaxWeatherStation"), F.max("AirTemperature").alias("MaxAirTemperature"))
        .select("MaxWeatherStation", "Year", "MaxAirTemperature")
        .orderBy("MaxAirTemperature")
    )


def february_answers(df: DataFrame, month: int = 2) -> dict[str, DataFrame]:
    """The five February answers by name."""
    return {
        "weather_february_counts": month_count(df, month),
        "weather_february_mean": month_avg(df, month),
        "weather_february_stddev": month_stddev(df, month),
        "weather_station_february_mean": station_avg(df, month),
        "weather_february_median": month_median(df, month),
    }


def save_answers(df: DataFrame, base: str, month: int = 2) -> DataFrame:
    """Write the five February answers as Parquet datasets below ``base``, replacing earlier ones.

    The input should already be materialised (for example the stored February
    rows, or a month of the partitioned store), since each answer is its own scan.  Returns one row
    per dataset: ``dataset, row_count`` counted from the read-back.
    """
    spark = df.sparkSession
    rows = []
    for name, answer in february_answers(df, month).items():
        path = f"{base.rstrip('/')}/{name}"
        write(answer, path, "parquet", mode="overwrite")
        rows.append(spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("dataset"), "row_count"))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------------------
# Cleaning and selection


def month_rows(df: DataFrame, years: Iterable[int] | None = None, month: int = 2, stored: bool = True) -> DataFrame:
    """Every row of ``month`` in the listed ``years``, with the month written as date ranges.

    Each year contributes ``first day <= date < first day of next month``.  On a
    ``stored`` typed table these are plain comparisons on the date column that
    reach the scan as pushed filters and skip row groups, which
    ``month(date) = 2`` cannot do.  Without ``stored`` the date is compared with
    the range of its own year only: where the date is still parsed from text, each
    comparison repeats the parse, so their number must not grow with the years.
    """
    years = list(range(1930, 2024)) if years is None else list(years)
    if not years:
        return df.where(F.lit(False))
    d = F.col("ObservationDate")

    def one(year: Column) -> Column:
        start = F.make_date(year, F.lit(month), F.lit(1))
        return (d >= start) & (d < F.add_months(start, 1))

    if not stored:
        return df.where(F.year(d).isin(years) & one(F.year(d)))
    return df.where(reduce(lambda a, b: a | b, [one(F.lit(y)) for y in years]))


def null_sentinels(df: DataFrame) -> DataFrame:
    """Replace each measurement equal to its all-nines code by NULL; other columns unchanged."""
    exprs = []
    for name in df.columns:
        if name in SENTINELS:
            c = F.col(name)
            exprs.append(F.when(c != F.lit(SENTINELS[name]).cast(df.schema[name].dataType), c).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def month_summary(df: DataFrame, month: int = 2) -> DataFrame:
    """One February answer table per year, computed in one pass over sentinel-free rows.

    ``NoOfRecords`` counts all February rows; mean, exact lower median and sample
    standard deviation are over non-NULL temperatures, after
    :func:`null_sentinels`.  The exact median keeps one counter per distinct
    temperature (a few thousand values of tenths of a degree), so its memory is
    bounded however many rows a year holds.
    """
    rows = february(null_sentinels(df), month)
    return rows.groupBy(F.year("ObservationDate").alias("Year")).agg(
        F.count("*").alias("NoOfRecords"),
        F.avg("AirTemperature").alias("AvgAirTemperature"),
        lower_median("AirTemperature").cast("double").alias("MedianAirTemperature"),
        F.stddev_samp("AirTemperature").alias("StdDevAirTemperature"),
    )


def save_month_summary(df: DataFrame, path: str, month: int = 2) -> DataFrame:
    """Write :func:`month_summary` as Parquet at ``path``, replacing it, and read it back."""
    write(month_summary(df, month), path, "parquet", mode="overwrite")
    return df.sparkSession.read.parquet(path)


def approx_median(df: DataFrame, relative_error: float = 0.25) -> DataFrame:
    """Whole-table approximate median of the temperature, rank error at most ``relative_error * n``."""
    return df.agg(
        F.percentile_approx("AirTemperature", 0.5, rank_accuracy(relative_error)).alias("median_air_temp")
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look; stops reading once ``n`` rows are found."""
    return df.limit(n)


def dedupe_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Distinct non-blank lines, compared on their full text including the tail."""
    return lines.where(not_blank(F.col(column))).select(column).distinct()


def dedupe_observations(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed observations with exact repeated raw lines removed.

    Equal to parsing the distinct lines.  Instead of shuffling whole lines
    (whose tails run to thousands of characters), each line is parsed where it
    is read and the rows are de-duplicated on a SHA-256 digest of the full line
    text: the shuffle carries a 32-byte key and the parsed columns.
    """
    line = F.col(column)
    rows = lines.where(not_blank(line)).select(
        F.unhex(F.sha2(line, 256)).alias("_line_digest"), *[field_column(line, f) for f in LAYOUT]
    )
    return rows.distinct().select(*WEATHER_COLUMNS)


# ---------------------------------------------------------------------------
# Validation


def line_problem(column: str = "value") -> Column:
    """Why a non-blank raw line is malformed, or NULL when it is well formed.

    ``short`` -- fewer than 105 characters; else ``bad_date`` -- positions 16-23
    are not a real ``yyyyMMdd`` date; else ``bad_number`` -- a numeric field is
    not an optionally signed integer.  Quality codes are never a reason.
    """
    line = F.col(column)
    fields = {f.name: f for f in LAYOUT}
    date_field = fields["ObservationDate"]
    bad_date = lenient_date(F.substring(line, date_field.start, date_field.length)).isNull()
    bad_number = reduce(
        lambda a, b: a | b,
        [~is_signed_integer(F.substring(line, fields[n].start, fields[n].length)) for n in VALIDATED_NUMBERS],
    )
    return (
        F.when(F.length(line) < RECORD_LENGTH, F.lit("short"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )


def classify_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Non-blank lines with a ``reason`` column (NULL for good lines)."""
    return lines.where(not_blank(F.col(column))).select(F.col(column).alias("value"), line_problem(column).alias("reason"))


def quarantine_malformed(lines: DataFrame, quarantine_path: str, typed_path: str) -> tuple[DataFrame, DataFrame]:
    """Write malformed lines with their reason to ``quarantine_path`` and good lines, typed, to ``typed_path``.

    Both outputs replace earlier ones.  Returns ``(quarantine, typed)`` read back.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines)
    write(classified.where(F.col("reason").isNotNull()), quarantine_path, "parquet")
    write(typed(classified.where(F.col("reason").isNull()).select("value")), typed_path, "parquet")
    return spark.read.parquet(quarantine_path), spark.read.schema(WEATHER_TYPED).parquet(typed_path)


def quality_profile(lines: DataFrame, column: str = "value") -> DataFrame:
    """Counts of non-blank lines per measured field and quality-code character.

    Each line yields one (field, code) pair per field, code NULL when the line
    is shorter than the code's position; a partial aggregate per task keeps the
    shuffle to a few hundred rows whatever the input size.
    """
    line = F.col(column)
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.when(F.length(line) >= pos, F.substring(line, pos, 1)).alias("code"))
            for name, pos in QUALITY_CODE_POSITIONS
        ]
    )
    exploded = lines.where(not_blank(line)).select(F.inline(pairs))
    return exploded.groupBy("field", "code").agg(F.count("*").alias("lines"))


# ---------------------------------------------------------------------------
# Keyed store and partitioned store

OBSERVATION_KEY = ["WeatherStation", "WBAN", "ObservationDate", "ObservationHour"]


def keyed_observations(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed observations carrying their source line (``_line``), rows with a NULL key part dropped."""
    kept = lines.where(not_blank(F.col(column)))
    rows = kept.select(*[field_column(F.col(column), f) for f in LAYOUT], F.col(column).alias("_line"))
    return rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in OBSERVATION_KEY]))


def upsert_observations(spark: SparkSession, table_root: str, lines: DataFrame, column: str = "value", months: int = 12) -> DataFrame:
    """Merge raw ``lines`` into the keyed observation table at ``table_root``.

    One row per (station, WBAN, date, hour).  When several lines share a key
    the row parsed from the greatest line text (code-point order) wins, so the
    table does not depend on batch order, and merging a batch again changes
    nothing.  The table is kept in parts of ``months`` months, and only parts that
    ``lines`` fall into are rewritten: take 1 where a year holds terabytes, and the same
    number for every merge.  Returns the merged table with its 19 typed columns.
    """
    part = F.floor((F.year("ObservationDate") * 12 + F.month("ObservationDate") - 1) / months)
    merged = upsert_parts(spark, table_root, keyed_observations(lines, column), OBSERVATION_KEY, ["_line"], part)
    return merged.select(*WEATHER_COLUMNS)


def with_year_month(df: DataFrame) -> DataFrame:
    """The typed table plus ``ObsYear`` and ``ObsMonth`` (NULL for a NULL date)."""
    return df.withColumns(
        {"ObsYear": F.year("ObservationDate"), "ObsMonth": F.month("ObservationDate")}
    )


PARTITIONED_SCHEMA = T.StructType(
    WEATHER_TYPED.fields + [T.StructField("ObsYear", T.IntegerType()), T.StructField("ObsMonth", T.IntegerType())]
)


def write_partitioned(df: DataFrame, path: str, cluster: bool = True, max_records_per_file: int = 5_000_000) -> None:
    """Store the typed table as Parquet partitioned by ``ObsYear``/``ObsMonth``, replacing earlier output.

    NULL dates go to Spark's default partition.  With ``cluster`` (the
    default) rows are first range-partitioned on year, month, station, WBAN,
    date and hour: each task then writes one contiguous slice of one or two
    months, so a month becomes a few large files sorted by station instead of
    one small file from every input split, and station filters can skip row
    groups.  The extra keys let the range partitioner split a hot station
    across tasks.  ``cluster=False`` skips that shuffle when the input is
    already ordered by time.
    """
    rows = with_year_month(df)
    if cluster:
        rows = rows.repartitionByRange(
            "ObsYear", "ObsMonth", "WeatherStation", "WBAN", "ObservationDate", "ObservationHour"
        )
    (
        rows.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("ObsYear", "ObsMonth")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Read the partitioned store in full, or only one year and/or month.

    Filters on the partition columns prune folders before any file is opened.
    """
    df = spark.read.schema(PARTITIONED_SCHEMA).parquet(path)
    if year is not None:
        df = df.where(F.col("ObsYear") == year)
    if month is not None:
        df = df.where(F.col("ObsMonth") == month)
    return df


# ---------------------------------------------------------------------------
# Station statistics


def valid_temperature() -> Column:
    """The air temperature when it is a real reading: not NULL and not 999.9."""
    t = F.col("AirTemperature")
    return F.when(t != MISSING_TEMPERATURE, t)


def station_daily_summary(df: DataFrame) -> DataFrame:
    """Per station (station id and WBAN) and date: observations and valid-temperature statistics."""
    valid = valid_temperature()
    return (
        df.where(F.col("ObservationDate").isNotNull())
        .groupBy(*STATION, "ObservationDate")
        .agg(
            F.count("*").alias("observations"),
            F.count(valid).alias("valid_temps"),
            F.min(valid).alias("min_temp"),
            F.max(valid).alias("max_temp"),
            F.avg(valid).alias("mean_temp"),
        )
    )


def monthly_climatology(df: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: valid readings and their mean."""
    valid = valid_temperature()
    return (
        df.where(F.col("ObservationDate").isNotNull())
        .groupBy(*STATION, F.month("ObservationDate").alias("Month"))
        .agg(F.count(valid).alias("valid_temps"), F.avg(valid).alias("mean_temp"))
    )


def temperature_anomaly(df: DataFrame) -> DataFrame:
    """Monthly mean per station and year against the station's all-years mean for that month.

    One scan: monthly sums and counts are aggregated once, and the long-term
    mean is derived from them with a window over (station, month), whose groups
    hold one row per year -- so the raw rows are never grouped twice.
    """
    from pyspark.sql import Window

    valid = valid_temperature()
    monthly = (
        df.where(F.col("ObservationDate").isNotNull())
        .groupBy(*STATION, F.year("ObservationDate").alias("Year"), F.month("ObservationDate").alias("Month"))
        .agg(F.sum(valid).alias("_sum"), F.count(valid).alias("_n"))
        .where(F.col("_n") > 0)
    )
    w = Window.partitionBy(*STATION, "Month")
    return monthly.select(
        *STATION,
        "Year",
        "Month",
        (F.col("_sum") / F.col("_n")).alias("mean_temp"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("climate_mean"),
    ).withColumn("anomaly", F.col("mean_temp") - F.col("climate_mean"))


def station_coverage(df: DataFrame) -> DataFrame:
    """Per station and year: observations, distinct observed days and the valid-temperature share."""
    return (
        df.where(F.col("ObservationDate").isNotNull())
        .groupBy(*STATION, F.year("ObservationDate").alias("Year"))
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("ObservationDate").alias("days"),
            F.count(valid_temperature()).alias("_valid"),
        )
        .select(*STATION, "Year", "observations", "days", (F.col("_valid") / F.col("observations")).alias("valid_temp_share"))
    )


def hottest_station_days(df: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` station-days with the highest daily maximum valid temperature.

    Ties are broken by station id, WBAN and date, ascending, so ranks are
    deterministic.  Daily maxima are aggregated first; the per-year ranking then
    sends at most ``k`` candidates per year from each task.
    """
    daily = (
        df.where(F.col("ObservationDate").isNotNull())
        .groupBy(*STATION, "ObservationDate")
        .agg(F.max(valid_temperature()).alias("max_temp"))
        .where(F.col("max_temp").isNotNull())
        .withColumn("Year", F.year("ObservationDate"))
    )
    ranked = top_k_per_group(
        daily,
        ["Year"],
        [F.desc("max_temp"), F.asc("WeatherStation"), F.asc("WBAN"), F.asc("ObservationDate")],
        k,
    )
    return ranked.select("Year", F.col("rank").cast("int"), *STATION, "ObservationDate", "max_temp")


def approx_distinct_stations(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct stations (station id, WBAN) per year.

    Uses mergeable HLL sketches with 2^``lg_config_k`` buckets (about 0.8%
    standard error at the default); small counts are kept exactly in the
    sketch's list mode.  Sketch size per year is fixed, whatever the rows.
    """
    key = F.concat(F.col("WeatherStation"), F.col("WBAN"))
    return (
        df.where(F.col("ObservationDate").isNotNull())
        .groupBy(F.year("ObservationDate").alias("Year"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).alias("stations"))
    )


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per year and month, over sentinel-free rows: records, mean, exact lower median and sample spread.

    The all-months form of :func:`month_summary`; rows with a NULL date are left out.
    Equal temperatures of a month are counted first.  What is left of a month is a row for
    each distinct temperature, some hundreds, so the median needs no buffer of readings.
    """
    rows = null_sentinels(df).where(F.col("ObservationDate").isNotNull())
    months = [F.year("ObservationDate").alias("Year"), F.month("ObservationDate").alias("Month")]
    counted = rows.groupBy(*months, F.col("AirTemperature").alias("t")).agg(F.count("*").alias("records"))
    known = F.when(F.col("t").isNotNull(), F.col("records")).otherwise(0)
    month = Window.partitionBy("Year", "Month")
    ranked = counted.withColumns({"n": known, "up_to": F.sum(known).over(month.orderBy("t"))})
    ranked = ranked.withColumns({"known": F.sum("n").over(month), "mean": F.sum(F.col("n") * F.col("t")).over(month) / F.nullif(F.sum("n").over(month), F.lit(0))})
    spread = F.sum(F.col("n") * F.pow(F.col("t") - F.col("mean"), 2)) / F.nullif(F.max("known") - 1, F.lit(0))
    return ranked.groupBy("Year", "Month").agg(
        F.sum("records").alias("NoOfRecords"),
        F.max("mean").alias("AvgAirTemperature"),
        F.min(F.when(2 * F.col("up_to") >= F.col("known"), F.col("t"))).alias("MedianAirTemperature"),
        F.sqrt(spread).alias("StdDevAirTemperature"),
    )


def wind_sectors(df: DataFrame, width: int = 45) -> DataFrame:
    """Per station, the readings and the share of wind directions in each sector of ``width`` degrees.

    Directions from 0 to 360 count, 360 as 0.  A station with any such reading has a
    row for every sector.  One aggregation with a counter per sector; nothing is joined.
    """
    direction = F.col("WindDirection")
    starts = range(0, 360, width)
    sector = (direction % 360) - (direction % 360) % width
    counts = (
        df.where(direction.between(0, 360))
        .groupBy(*STATION)
        .agg(F.count("*").alias("total"), F.array(*[F.count_if(sector == s) for s in starts]).alias("counts"))
    )
    return counts.select(*STATION, "total", F.posexplode("counts").alias("sector", "readings")).select(
        *STATION, (F.col("sector") * width).alias("sector_start"), "readings", (F.col("readings") / F.col("total")).alias("share")
    )


def station_catalog(df: DataFrame) -> DataFrame:
    """One row per station (station id, WBAN): observations, first and last date, and its position.

    Position fields are taken after :func:`null_sentinels`; ``fixed_position``
    is true when every reading of latitude, longitude and elevation agrees
    (NULLs ignored), so a moved or mis-keyed station stands out.
    """
    clean = null_sentinels(df)
    agg = clean.groupBy(*STATION).agg(
        F.count("*").alias("observations"),
        F.min("ObservationDate").alias("first_date"),
        F.max("ObservationDate").alias("last_date"),
        *[F.min(c).alias(f"_min_{c}") for c in ("Latitude", "Longitude", "Elevation")],
        *[F.max(c).alias(f"_max_{c}") for c in ("Latitude", "Longitude", "Elevation")],
    )
    fixed = reduce(
        lambda a, b: a & b,
        [F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) for c in ("Latitude", "Longitude", "Elevation")],
    )
    return agg.select(
        *STATION,
        "observations",
        "first_date",
        "last_date",
        F.col("_min_Latitude").alias("latitude"),
        F.col("_min_Longitude").alias("longitude"),
        F.col("_min_Elevation").alias("elevation"),
        fixed.alias("fixed_position"),
    )


def station_gaps(df: DataFrame) -> DataFrame:
    """Per station: observed span, observed days and the longest run of days without observations.

    Works on distinct (station, day) rows, so a station's window holds at most
    one row per calendar day however many observations it has.  The longest
    gap is the most days strictly between two observed days; ``gap_start`` is
    its first missing day (the earliest such run on ties), NULL without a gap.
    """
    from pyspark.sql import Window

    days = df.where(F.col("ObservationDate").isNotNull()).select(*STATION, "ObservationDate").distinct()
    prev = F.lag("ObservationDate").over(Window.partitionBy(*STATION).orderBy("ObservationDate"))
    steps = days.withColumn("_prev", prev).withColumn(
        "_gap", F.datediff(F.col("ObservationDate"), F.col("_prev")) - 1
    )
    best = F.max(F.struct(F.col("_gap").alias("gap"), (-F.unix_date(F.col("_prev"))).alias("neg_prev")))
    agg = steps.groupBy(*STATION).agg(
        F.min("ObservationDate").alias("first_date"),
        F.max("ObservationDate").alias("last_date"),
        F.count("*").alias("observed_days"),
        best.alias("_best"),
    )
    gap = F.coalesce(F.col("_best.gap"), F.lit(0))
    start = F.when(gap > 0, F.date_add(F.date_from_unix_date(-F.col("_best.neg_prev")), 1))
    return agg.select(
        *STATION, "first_date", "last_date", "observed_days", gap.cast("int").alias("longest_gap_days"), start.alias("gap_start")
    )


# ---------------------------------------------------------------------------
# Exports and conversions

EXPORT_TARGETS = [
    Target("csv", "csv"),
    Target("csv_lz4", "csv", compression="lz4"),
    Target("json", "json"),
    Target("parquet", "parquet", compression="snappy"),
    Target("csv_single", "csv", mode="errorifexists", single_file=True),
]


def export_typed(df: DataFrame, base: str, targets: list[Target] | None = None) -> DataFrame:
    """Fan the typed table out to CSV, LZ4 CSV, JSON Lines, Parquet and single-file CSV below ``base``.

    Returns ``target, format, compression, part_files, row_count`` per dataset.
    """
    return export(df, base, targets or EXPORT_TARGETS, schema=WEATHER_TYPED)


def convert(spark: SparkSession, csv_path: str, base: str, schema: T.StructType = WEATHER_TYPED) -> dict[str, DataFrame]:
    """Typed CSV (with header) to JSON Lines and Parquet below ``base``, each read back under ``schema``."""
    source = read_csv(spark, csv_path, schema, header=True)
    json_path = f"{base.rstrip('/')}/json"
    parquet_path = f"{base.rstrip('/')}/parquet"
    write(source, parquet_path, "parquet", mode="overwrite")
    parquet = read_back(spark, parquet_path, "parquet", schema)
    write(parquet, json_path, "json", mode="overwrite")
    return {"json": read_json(spark, json_path, schema), "parquet": parquet}


# ---------------------------------------------------------------------------
# Jobs over the input tables


def run_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every raw line and store the typed table as Parquet; returns the stored table."""
    return write_typed(observations(spark, tables_dir), scratch_path(spark, "weather_typed"))


def run_low_visibility_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-visibility days per station and year over the whole raw table."""
    return low_visibility_days(observations(spark, tables_dir))


def run_low_visibility_days_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-visibility days computed from SQL text over a temporary view of the typed table."""
    view = f"weather_observations_{uuid.uuid4().hex[:12]}"
    return low_visibility_days_sql(observations(spark, tables_dir), view=view)


def run_february_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February records per year."""
    return month_count(observations(spark, tables_dir))


def run_february_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean February temperature per year."""
    return month_avg(observations(spark, tables_dir))


def run_february_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February temperature standard deviation per year."""
    return month_stddev(observations(spark, tables_dir))


def run_station_february_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean February temperature per station, sentinels included."""
    return station_avg(observations(spark, tables_dir))


def run_february_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median February temperature per year."""
    return month_median(observations(spark, tables_dir))


def run_yearly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest station id and temperature per year."""
    return yearly_max(observations(spark, tables_dir))


def run_february_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse once, store only the February rows, then save the five February answers from them.

    The five answers each scan their input; storing the February slice first
    means they read about a twelfth of the table instead of all of it.
    """
    feb = write_typed(february(observations(spark, tables_dir)), scratch_path(spark, "weather_february_rows"))
    return save_answers(feb, scratch_path(spark, "weather_february_answers"))


def run_february_by_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every February row of 1930-2023, selected with date ranges."""
    return month_rows(observations(spark, tables_dir), stored=False)


def run_null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table with all-nines codes replaced by NULL."""
    return null_sentinels(observations(spark, tables_dir))


def run_february_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-table February summary, saved as Parquet and read back."""
    return save_month_summary(observations(spark, tables_dir), scratch_path(spark, "weather_february_summary"))


def run_approx_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table approximate median temperature."""
    return approx_median(observations(spark, tables_dir))


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty rows of the typed table."""
    return preview(observations(spark, tables_dir))


def run_dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table without repeated raw lines."""
    return dedupe_observations(lines_table(spark, tables_dir))


def run_quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw lines into a quarantine and the typed table; returns the quarantine."""
    base = scratch_path(spark, "weather_quarantine")
    quarantined, _ = quarantine_malformed(lines_table(spark, tables_dir), f"{base}/quarantine", f"{base}/typed")
    return quarantined


def run_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-code profile of the raw lines."""
    return quality_profile(lines_table(spark, tables_dir))


def run_observation_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all raw lines into an empty keyed observation table."""
    return upsert_observations(spark, scratch_path(spark, "weather_observations"), lines_table(spark, tables_dir))


def run_partitioned_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed table by year and month and read it all back.

    The range partitioning samples its input before it reads it, so the lines are parsed into a typed table first.
    """
    path = scratch_path(spark, "weather_partitioned")
    typed = write_typed(observations(spark, tables_dir), scratch_path(spark, "weather_typed"))
    write_partitioned(typed, path)
    return read_partitioned(spark, path)


def run_station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature summary per station."""
    return station_daily_summary(observations(spark, tables_dir))


def run_monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term monthly mean temperature per station."""
    return monthly_climatology(observations(spark, tables_dir))


def run_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature anomalies per station."""
    return temperature_anomaly(observations(spark, tables_dir))


def run_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly observation coverage per station."""
    return station_coverage(observations(spark, tables_dir))


def run_hottest_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest station-days of each year."""
    return hottest_station_days(observations(spark, tables_dir))


def run_approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per year."""
    return approx_distinct_stations(observations(spark, tables_dir))


def run_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the typed table to the five datasets."""
    return export_typed(observations(spark, tables_dir), scratch_path(spark, "weather_export"))


def run_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel-free temperature summary per year and month."""
    return monthly_summary(observations(spark, tables_dir))


def run_wind_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of wind readings in each of eight direction sectors per station."""
    return wind_sectors(observations(spark, tables_dir))


def run_station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station with its span of dates and position."""
    return station_catalog(observations(spark, tables_dir))


def run_station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest observation outage per station."""
    return station_gaps(observations(spark, tables_dir))
