"""Fire-department dispatches: one row per unit sent to a call.

The historical answers combine two predicates differently on purpose:

* the *year set* -- ``CallType`` is not NULL and the ``CallDate`` text
  contains the year (a text match, kept so yearly answers stay comparable);
* the *fire group* -- ``CallTypeGroup`` starts with ``Fire`` (case-sensitive,
  so ``fire`` and NULL are out).

Each function states which it uses.  Dates are ``MM/dd/yyyy`` text and the
availability time is 12-hour ``MM/dd/yyyy hh:mm:ss AM|PM``; parsed values are
wall-clock timestamps in the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.stats import pearson
from fieldbook.functions.text import clean_key, lenient_timestamp
from fieldbook.operators.sinks import write
from fieldbook.operators.topk import top_k
from fieldbook.schemas import FIRE_CALLS
from fieldbook.session import read_table, scratch_path
from fieldbook.sources.files import read_csv

DATE_FORMAT = "MM/dd/yyyy"
DATETIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Accuracy of the delay quantile sketches: rank error at most n/1000.
QUANTILE_ACCURACY = 1000


def read_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read dispatch CSV with a header under the declared 28-column schema."""
    return read_csv(spark, path, FIRE_CALLS, header=True)


def calls_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``fire_calls`` table."""
    return read_table(spark, tables_dir, "fire_calls")


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add ``IDate``, ``OnDate`` and ``AvlDtTS`` parsed from the text columns, keeping the originals.

    Text that does not parse, or NULL, gives NULL.
    """
    return df.withColumns(
        {
            "IDate": lenient_timestamp(F.col("CallDate"), DATE_FORMAT),
            "OnDate": lenient_timestamp(F.col("WatchDate"), DATE_FORMAT),
            "AvlDtTS": lenient_timestamp(F.col("AvailableDtTm"), DATETIME_FORMAT),
        }
    )


def in_year_set(year: int = 2018) -> Column:
    """Calls with a call type whose date text contains ``year``."""
    return F.col("CallType").isNotNull() & F.col("CallDate").contains(str(year))


def in_fire_group() -> Column:
    """Calls whose type group starts with ``Fire`` (case-sensitive)."""
    return F.col("CallTypeGroup").startswith("Fire")


def call_types(df: DataFrame, year: int = 2018) -> DataFrame:
    """Distinct call types in the year set, any group."""
    return df.where(in_year_set(year)).select("CallType").distinct()


def calls_by_month(df: DataFrame, year: int = 2018) -> DataFrame:
    """Year set and fire group, counted per month of ``IDate``; busiest first."""
    kept = with_timestamps(df).where(in_year_set(year) & in_fire_group())
    return kept.groupBy(F.month("IDate").alias("month")).agg(F.count("*").alias("count")).orderBy(F.desc("count"))


def calls_by_neighborhood(df: DataFrame, year: int = 2018, city: str = "San Francisco") -> DataFrame:
    """Year set, fire group and a city containing ``city`` (case-sensitive), per neighbourhood; busiest first."""
    kept = df.where(in_year_set(year) & in_fire_group() & F.col("City").contains(city))
    return kept.groupBy("Neighborhood").agg(F.count("*").alias("count")).orderBy(F.desc("count"))


def worst_delays(df: DataFrame, year: int = 2018, limit: int | None = None) -> DataFrame:
    """Individual dispatches of the year set and fire group by delay, longest first (NULL last).

    The unique ``RowID`` completes the sort key, so equal delays (or many
    NULLs) can be split between sort partitions.
    """
    kept = df.where(in_year_set(year) & in_fire_group())
    order = [F.desc_nulls_last("Delay"), F.asc("Neighborhood"), F.asc("RowID")]
    ranked = top_k(kept, order, limit) if limit else kept.orderBy(*order)
    return ranked.select("Neighborhood", "Delay")


def calls_by_zip(df: DataFrame) -> DataFrame:
    """Fire-group calls of all years per (neighbourhood, zip code); NULL keys form groups."""
    return df.where(in_fire_group()).groupBy("Neighborhood", "Zipcode").agg(F.count("*").alias("num_calls"))


def zip_correlation(df: DataFrame, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of zip code with ``num_calls`` over :func:`calls_by_zip`.

    ``nulls="zero"`` takes a NULL zip code as 0 and keeps the row (the rule of the
    published answer); ``nulls="skip"`` leaves such rows out.  NULL for zero
    variance or fewer than two rows.
    """
    groups = calls_by_zip(df)
    zip_code = F.coalesce(F.col("Zipcode"), F.lit(0)) if nulls == "zero" else F.col("Zipcode")
    return groups.agg(pearson(zip_code.cast("double"), F.col("num_calls").cast("double")).alias("correlation"))


def busiest_week(df: DataFrame, year: int = 2018) -> DataFrame:
    """Among all calls with ``IDate`` in calendar ``year``, the ISO week with most rows; ties to the lowest week."""
    kept = with_timestamps(df).where(F.year("IDate") == year)
    weeks = kept.groupBy(F.weekofyear("IDate").alias("week")).agg(F.count("*").alias("count"))
    return top_k(weeks, [F.desc("count"), F.asc("week")], 1)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it, and read it back with the same schema."""
    write(df, path, "parquet", mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delay_by_battalion(df: DataFrame) -> DataFrame:
    """Per battalion: distinct calls, dispatches, mean and max delay (negatives kept, NULLs ignored)."""
    return df.groupBy("Battalion").agg(
        F.count_distinct("CallNumber").alias("calls"),
        F.count("*").alias("dispatches"),
        F.avg("Delay").alias("mean_delay"),
        F.max("Delay").alias("max_delay"),
    )


def delay_percentiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delay per call type group (sketch per group)."""
    q = F.percentile_approx("Delay", [0.5, 0.9], accuracy)
    return (
        df.where(F.col("Delay").isNotNull())
        .groupBy("CallTypeGroup")
        .agg(F.count("Delay").alias("n_values"), q.alias("_q"))
        .select("CallTypeGroup", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def units_per_incident(df: DataFrame) -> DataFrame:
    """Per incident: distinct calls, units dispatched, distinct unit ids and the highest alarm level."""
    return df.groupBy("IncidentNumber").agg(
        F.count_distinct("CallNumber").alias("calls"),
        F.count("*").alias("units"),
        F.count_distinct("UnitID").alias("distinct_units"),
        F.max("NumAlarms").alias("max_alarms"),
    )


def yearly_type_counts(df: DataFrame) -> DataFrame:
    """Distinct calls and dispatches per calendar year of the call date and call type."""
    year = F.year(F.try_to_date(F.col("CallDate"), DATE_FORMAT))
    return (
        df.withColumn("year", year)
        .where(F.col("year").isNotNull())
        .groupBy("year", "CallType")
        .agg(F.count_distinct("CallNumber").alias("calls"), F.count("*").alias("dispatches"))
    )


def city_counts(df: DataFrame) -> DataFrame:
    """Dispatches per city, ignoring case and surrounding spaces; abbreviations stay apart."""
    return df.groupBy(clean_key(F.col("City")).alias("city")).agg(F.count("*").alias("dispatches"))


def response_by_hour(df: DataFrame) -> DataFrame:
    """Dispatches and response delay per hour of day of the availability time (0-23).

    Rows whose availability time does not parse are left out; ``delays`` counts
    the dispatches with a known delay, over which ``mean_delay`` is taken.
    """
    hours = with_timestamps(df).where(F.col("AvlDtTS").isNotNull())
    return hours.groupBy(F.hour("AvlDtTS").alias("hour")).agg(
        F.count("*").alias("dispatches"), F.count("Delay").alias("delays"), F.avg("Delay").alias("mean_delay")
    )


def unit_workload(df: DataFrame) -> DataFrame:
    """Per unit and calendar year of the call date: dispatches, active days and the busiest day.

    Dispatches are counted per (unit, day) first; the windows then run over at
    most 366 day rows per unit and year.  Ties for the busiest day go to the
    earliest.  Rows whose call date does not parse are left out.
    """
    from pyspark.sql import Window

    day = F.try_to_date(F.col("CallDate"), DATE_FORMAT)
    daily = (
        df.withColumn("_day", day)
        .where(F.col("_day").isNotNull())
        .groupBy("UnitID", F.year("_day").alias("year"), "_day")
        .agg(F.count("*").alias("_n"))
    )
    unit_year = Window.partitionBy("UnitID", "year")
    ranked = daily.withColumns(
        {
            "dispatches": F.sum("_n").over(unit_year),
            "active_days": F.count("*").over(unit_year),
            "_rank": F.row_number().over(unit_year.orderBy(F.desc("_n"), F.asc("_day"))),
        }
    )
    return ranked.where(F.col("_rank") == 1).select(
        "UnitID",
        "year",
        F.col("dispatches").cast("bigint"),
        F.col("active_days").cast("bigint"),
        F.col("_day").alias("busiest_day"),
        F.col("_n").alias("busiest_day_dispatches"),
    )


def incident_timeline(df: DataFrame) -> DataFrame:
    """Per incident: calls, units, first call date, last availability time and hours open.

    ``hours_open`` runs from midnight of the first call date to the last time
    a unit became available; NULL when either end is unknown.
    """
    stamped = with_timestamps(df)
    agg = stamped.groupBy("IncidentNumber").agg(
        F.count_distinct("CallNumber").alias("calls"),
        F.count("*").alias("units"),
        F.min("IDate").alias("first_call"),
        F.max("AvlDtTS").alias("last_available"),
    )
    hours = (F.unix_seconds(F.col("last_available")) - F.unix_seconds(F.col("first_call"))) / 3600
    return agg.withColumn("hours_open", hours.cast("double"))


def load_baseline(df: DataFrame, days: int = 28) -> DataFrame:
    """Each battalion's distinct calls per calendar day against their mean over the ``days`` before.

    The calendar runs from the first to the last valid ``CallDate`` of all battalions and has no
    gaps: a day without calls counts as 0.  The mean is NULL until ``days`` days have passed.
    Calls are counted per battalion and day before the frame moves over them, so a window
    holds one row per calendar day however busy the battalion is.
    """
    calls = df.select("Battalion", F.to_date(lenient_timestamp(F.col("CallDate"), DATE_FORMAT)).alias("day"), "CallNumber").where("day is not null")
    counted = calls.distinct().groupBy("Battalion", "day").agg(F.count("CallNumber").alias("calls"))
    first, last = calls.agg(F.min("day"), F.max("day")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    every_day = calls.select("Battalion").distinct().select("Battalion", calendar, F.lit(0).cast("bigint").alias("calls"))
    daily = counted.union(every_day).groupBy("Battalion", "day").agg(F.sum("calls").alias("calls"))
    before = Window.partitionBy("Battalion").orderBy("day").rowsBetween(-days, -1)
    usual = F.when(F.col("day") >= F.date_add(F.lit(first).cast("date"), days), F.avg("calls").over(before))
    return daily.withColumn("usual_calls", usual).withColumn("above_usual", F.col("calls") - F.col("usual_calls"))


# ---------------------------------------------------------------------------
# Jobs over the input tables


def run_call_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct call types among calls dated 2018."""
    return call_types(calls_table(spark, tables_dir))


def run_calls_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire-group calls of 2018 per month, busiest first."""
    return calls_by_month(calls_table(spark, tables_dir))


def run_calls_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire-group calls of 2018 in San Francisco per neighbourhood, busiest first."""
    return calls_by_neighborhood(calls_table(spark, tables_dir))


def run_worst_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fire-group dispatch of 2018 by delay, longest first."""
    return worst_delays(calls_table(spark, tables_dir))


def run_calls_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire-group calls of all years per neighbourhood and zip code."""
    return calls_by_zip(calls_table(spark, tables_dir))


def run_zip_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of zip code with fire-group call counts."""
    return zip_correlation(calls_table(spark, tables_dir))


def run_busiest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISO week of 2018 with the most dispatches, and its count."""
    return busiest_week(calls_table(spark, tables_dir))


def run_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch table with parsed timestamps, stored as Parquet and read back."""
    return parquet_roundtrip(with_timestamps(calls_table(spark, tables_dir)), scratch_path(spark, "fire_calls"))


def run_delay_by_battalion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, dispatches and delay statistics per battalion."""
    return delay_by_battalion(calls_table(spark, tables_dir))


def run_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay per call type group."""
    return delay_percentiles(calls_table(spark, tables_dir))


def run_units_per_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, units and highest alarm level per incident."""
    return units_per_incident(calls_table(spark, tables_dir))


def run_yearly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and dispatches per year and call type."""
    return yearly_type_counts(calls_table(spark, tables_dir))


def run_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches per cleaned city name."""
    return city_counts(calls_table(spark, tables_dir))


def run_response_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches and mean delay per hour of the availability time."""
    return response_by_hour(calls_table(spark, tables_dir))


def run_unit_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches, active days and busiest day per unit and year."""
    return unit_workload(calls_table(spark, tables_dir))


def run_incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each incident stayed open, with its calls and units."""
    return incident_timeline(calls_table(spark, tables_dir))


def run_load_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calls per battalion against the mean of the four weeks before."""
    return load_baseline(calls_table(spark, tables_dir))
