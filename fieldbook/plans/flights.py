"""Flight departures: delay reports, a catalog table, exports and route analyses.

The ``date`` column is year-less ``MMddHHmm`` text.  Month and day are read
from it either in the year 1970 (where 29 February does not exist, as in the
published answers) or in a year the caller supplies.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.catalog import as_view, list_columns, save_table
from fieldbook.operators.sinks import Target, export, write
from fieldbook.operators.topk import top_k
from fieldbook.schemas import FLIGHTS
from fieldbook.session import cut_lineage, read_table, scratch_path
from fieldbook.sources.files import read_csv, read_json

# Delay classes in minutes, checked in order; upper and lower bounds are open.
DELAY_CLASSES = [
    ("Very Long Delays", 360, None),
    ("Long Delays", 120, 360),
    ("Short Delays", 60, 120),
    ("Tolerable Delays", 0, 60),
]
NO_DELAY = "No Delays"
EARLY = "Early"


def read_flights_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read flights CSV under the declared five-column schema; malformed fields become NULL."""
    return read_csv(spark, path, FLIGHTS, header=header)


def flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``flight_delays`` table."""
    return read_table(spark, tables_dir, "flight_delays")


def long_distance(df: DataFrame, over: int = 1000, limit: int | None = None) -> DataFrame:
    """Flights longer than ``over`` miles, longest first, duplicates kept.

    Distance is fixed per route, so a busy route is one long run of equal sort
    keys; the date and delay tie-breakers let the range partitioner of the
    global sort split it across tasks.
    """
    kept = df.where(F.col("distance") > over)
    order = [F.desc("distance"), F.asc("origin"), F.asc("destination"), F.asc("date"), F.asc("delay")]
    ranked = top_k(kept, order, limit) if limit else kept.orderBy(*order)
    return ranked.select("distance", "origin", "destination")


def route_delays(
    df: DataFrame, origin: str = "SFO", destination: str = "ORD", over: int = 120, limit: int = 10
) -> DataFrame:
    """The ``limit`` longest delays above ``over`` minutes on one route; ties by date, then distance."""
    kept = df.where((F.col("origin") == origin) & (F.col("destination") == destination) & (F.col("delay") > over))
    best = top_k(kept, [F.desc("delay"), F.asc("date"), F.asc("distance")], limit)
    return best.select("date", "delay", "origin", "destination")


def delay_label(delay: Column, close_gaps: bool = False) -> Column:
    """Delay class of ``delay``.

    By default the bounds are open, so delays of exactly 60, 120 or 360 minutes,
    and NULL, fall through to ``Early`` as in the published report.  With
    ``close_gaps`` the upper bounds are inclusive and NULL gets no label.
    """
    label = None
    for name, low, high in DELAY_CLASSES:
        cond = delay > low
        if high is not None:
            cond = cond & ((delay <= high) if close_gaps else (delay < high))
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.when(delay == 0, NO_DELAY)
    if close_gaps:
        return label.when(delay < 0, EARLY)
    return label.otherwise(EARLY)


def delay_labels(df: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Every flight with its delay class; origin ascending, delay descending.

    Destination and date break ties, so a dominant origin with many equal
    delays still spreads over several sort partitions.
    """
    labelled = df.withColumn("Flight_Delays", delay_label(F.col("delay"), close_gaps))
    ordered = labelled.orderBy(F.asc("origin"), F.desc("delay"), F.asc("destination"), F.asc("date"))
    return ordered.select("delay", "origin", "destination", "Flight_Delays")


def valid_departure(date: Column, year: int) -> Column:
    """True when ``MMddHHmm`` text is a real date-time in ``year``.

    Checked on the text itself (a real calendar day, hour 00-23, minute 00-59),
    so the answer does not depend on the session time zone.
    """
    day = F.try_to_date(F.concat(F.lit(f"{year:04d}"), F.substring(date, 1, 4)), "yyyyMMdd")
    hour = F.substring(date, 5, 2).try_cast("int")
    minute = F.substring(date, 7, 2).try_cast("int")
    return F.coalesce(date.rlike(r"^[0-9]{8}\z") & day.isNotNull() & (hour < 24) & (minute < 60), F.lit(False))


def with_month_day(df: DataFrame, year: int = 1970) -> DataFrame:
    """Add two-character ``dateMonth`` and ``dateDay`` from the ``MMddHHmm`` date read in ``year``.

    Both are NULL unless the text is a valid date-time in that year, so with
    the default 1970, 29 February gives NULL.
    """
    ok = valid_departure(F.col("date"), year)
    return df.withColumns(
        {"dateMonth": F.when(ok, F.substring("date", 1, 2)), "dateDay": F.when(ok, F.substring("date", 3, 2))}
    )


def with_date(df: DataFrame, year: int) -> DataFrame:
    """Add ``flight_date``: ``year`` with the month and day in characters 1-4 of ``date``, when a real date."""
    mmdd = F.substring("date", 1, 4)
    flight_date = F.when(
        mmdd.rlike(r"^[0-9]{4}\z"), F.try_to_date(F.concat(F.lit(f"{year:04d}"), mmdd), "yyyyMMdd")
    )
    return df.withColumn("flight_date", flight_date)


def period_top_delays(
    spark: SparkSession,
    table: str,
    origin: str = "ORD",
    month: int = 3,
    days: tuple[int, int] = (1, 15),
    limit: int = 5,
    view: str | None = None,
) -> DataFrame:
    """From catalog table ``table``: the ``limit`` longest delays from ``origin`` in a day range of ``month``.

    Month and day text compare as numbers; the day range is inclusive.  Ties by
    day, month and destination.  The result is also registered as temporary
    view ``view`` when given.
    """
    flights = spark.table(table)
    m = F.col("dateMonth").try_cast("int")
    d = F.col("dateDay").try_cast("int")
    kept = flights.where((F.col("origin") == origin) & (m == month) & d.between(days[0], days[1]))
    order = [F.desc_nulls_last("delay"), F.asc("dateDay"), F.asc("dateMonth"), F.asc("destination")]
    best = top_k(kept, order, limit).select("dateMonth", "dateDay", "delay", "origin", "destination")
    return as_view(best, view) if view else best


EXPORT_TARGETS = [
    Target("json", "json"),
    Target("json_lz4", "json", compression="lz4"),
    Target("parquet", "parquet", compression="snappy"),
]


def export_flights(df: DataFrame, base: str) -> DataFrame:
    """Write JSON Lines, LZ4 JSON Lines and Parquet below ``base``: ``target, compression, row_count``."""
    summary = export(df, base, EXPORT_TARGETS, schema=df.schema)
    return summary.select("target", "compression", "row_count")


def json_snappy_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write Snappy-compressed JSON Lines at ``path`` (replacing it) and read them back under the flight schema."""
    write(df, path, "json", mode="overwrite", compression="snappy")
    return read_json(df.sparkSession, path, FLIGHTS)


def _overlaps(a: str, b: str) -> bool:
    a = os.path.normpath(a.rstrip("/")) + "/"
    b = os.path.normpath(b.rstrip("/")) + "/"
    return a.startswith(b) or b.startswith(a)


def extract_origin(spark: SparkSession, source: str, target: str, origin: str = "ORD") -> DataFrame:
    """Copy every row departing ``origin`` from the Parquet dataset ``source`` to ``target``.

    Refuses a target inside the source or containing it, since overwriting it
    would destroy the data being read.  The origin filter reaches the Parquet
    scan as a pushed filter.  Returns the extract read back.
    """
    if _overlaps(source, target):
        raise ValueError(f"target {target!r} overlaps source {source!r}")
    rows = spark.read.parquet(source).where(F.col("origin") == origin)
    write(rows, target, "parquet", mode="overwrite")
    return spark.read.parquet(target)


def route_stats(df: DataFrame) -> DataFrame:
    """Flights and delay statistics per (origin, destination)."""
    return df.groupBy("origin", "destination").agg(
        F.count("*").alias("flights"), F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay")
    )


def reachable_airports(df: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every (origin, destination) reachable through observed routes, with the fewest hops.

    Breadth-first search as a loop of joins: each round extends only the pairs
    found in the previous round (the frontier) by one route, and keeps those not
    reached before.  The number of rounds is the graph's diameter.  Each
    round's new pairs are written once to the shared work root; the reached set
    is the union of those tables, so every plan reads files rather than
    recomputing earlier rounds.  The work per round is bounded by the
    reachable pairs, which are the output itself.
    """
    routes = df.select("origin", "destination").distinct().where(F.col("origin") != F.col("destination"))
    routes = cut_lineage(routes, "flight_routes")
    frontier = routes.withColumn("hops", F.lit(1))
    rounds = [frontier]
    hops = 1
    while max_rounds is None or hops < max_rounds:
        reached = rounds[0]
        for earlier in rounds[1:]:
            reached = reached.unionByName(earlier)
        step = (
            frontier.alias("f")
            .join(routes.alias("r"), F.col("f.destination") == F.col("r.origin"))
            .select(F.col("f.origin").alias("origin"), F.col("r.destination").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
        )
        fresh = step.join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti")
        fresh = cut_lineage(fresh.withColumn("hops", F.lit(hops + 1)), "flight_reach_round")
        if fresh.isEmpty():
            break
        rounds.append(fresh)
        frontier = fresh
        hops += 1
    reached = rounds[0]
    for later in rounds[1:]:
        reached = reached.unionByName(later)
    return reached.select("origin", "destination", F.col("hops").cast("int"))


def origin_delay_profile(df: DataFrame, late_after: int = 60) -> DataFrame:
    """Per origin and departure hour: flights, flights with a known delay, and the share more than ``late_after`` minutes late.

    Departures whose date text is not a valid date-time (read in the leap year
    2000, so 29 February counts) are left out; ``late_share`` is NULL when no
    delay is known.
    """
    hour = F.when(valid_departure(F.col("date"), 2000), F.substring("date", 5, 2).cast("int"))
    rows = df.withColumn("hour", hour).where(F.col("hour").isNotNull())
    late = F.when(F.col("delay").isNotNull(), (F.col("delay") > late_after).cast("int"))
    return rows.groupBy("origin", "hour").agg(
        F.count("*").alias("flights"),
        F.count("delay").alias("known_delays"),
        F.avg(late).alias("late_share"),
    )


def route_delay_trend(df: DataFrame) -> DataFrame:
    """Per route and departure month: flights, mean delay and its change from the previous calendar month.

    Months come from valid departure texts (read in the leap year 2000);
    ``change`` is NULL when the route has no known mean delay in the month
    before.  The window runs over at most twelve month rows per route.
    """
    from pyspark.sql import Window

    month = F.when(valid_departure(F.col("date"), 2000), F.substring("date", 1, 2).cast("int"))
    monthly = (
        df.withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("origin", "destination", "month")
        .agg(F.count("*").alias("flights"), F.avg("delay").alias("mean_delay"))
    )
    w = Window.partitionBy("origin", "destination").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_mean = F.lag("mean_delay").over(w)
    change = F.when(prev_month == F.col("month") - 1, F.col("mean_delay") - prev_mean)
    return monthly.withColumn("change", change)


def airport_traffic(df: DataFrame) -> DataFrame:
    """Per airport: departures and arrivals, each with its mean known delay.

    Every flight contributes one row for its origin and one for its
    destination, and a single aggregation counts both sides -- no join of a
    departures table with an arrivals table.  Means are NULL when no delay is
    known on that side.
    """
    ends = df.select(
        F.inline(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.col("delay").alias("dep_delay"), F.lit(None).cast("int").alias("arr_delay")),
                F.struct(F.col("destination").alias("airport"), F.lit(0).alias("dep"), F.lit(None).cast("int").alias("dep_delay"), F.col("delay").alias("arr_delay")),
            )
        )
    )
    return ends.groupBy("airport").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.avg("dep_delay").alias("mean_departure_delay"),
        (F.count("*") - F.sum("dep")).cast("bigint").alias("arrivals"),
        F.avg("arr_delay").alias("mean_arrival_delay"),
    )


# ---------------------------------------------------------------------------
# Delay model

MODEL_SPLIT_DAY = 25


def model_rows(df: DataFrame) -> DataFrame:
    """Rows usable for the delay model, with label and calendar features from the date text."""
    d = F.col("date")
    kept = df.where(F.col("delay").isNotNull() & d.rlike(r"^[0-9]{8}\z"))
    return kept.select(
        "origin",
        "destination",
        F.col("distance").cast("double").alias("distance"),
        F.substring(d, 1, 2).cast("int").alias("month"),
        F.substring(d, 3, 2).cast("int").alias("day"),
        F.substring(d, 5, 2).cast("int").alias("hour"),
        F.substring(d, 7, 2).cast("int").alias("minute"),
        (F.col("delay") > 60).cast("double").alias("label"),
    )


def delay_model(df: DataFrame) -> DataFrame:
    """Train a logistic-regression delay classifier on days 1-24 and score days 25 onwards.

    Features: origin, destination and departure hour one-hot encoded, the
    route distance, month and minute.  Training and scoring are Spark ML
    pipelines over the DataFrame, distributed like any other stage.  Returns
    ``train_rows, test_rows, positive_rate, auc`` (area under the ROC curve of
    the test scores).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    rows = model_rows(df)
    train = rows.where(F.col("day") < MODEL_SPLIT_DAY)
    test = rows.where(F.col("day") >= MODEL_SPLIT_DAY)
    stages = [
        StringIndexer(inputCols=["origin", "destination"], outputCols=["origin_ix", "destination_ix"], handleInvalid="keep"),
        OneHotEncoder(
            inputCols=["origin_ix", "destination_ix", "hour", "month"],
            outputCols=["origin_v", "destination_v", "hour_v", "month_v"],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=["origin_v", "destination_v", "hour_v", "month_v", "distance", "minute"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    auc = evaluator.evaluate(scored)
    is_test = F.col("day") >= MODEL_SPLIT_DAY
    return rows.agg(
        F.count(F.when(~is_test, 1)).alias("train_rows"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
        F.avg(F.when(is_test, F.col("label"))).alias("positive_rate"),
    ).withColumn("auc", F.lit(float(auc)))


# ---------------------------------------------------------------------------
# Jobs over the input tables


def run_route_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest SFO to ORD delays above two hours."""
    return route_delays(flights_table(spark, tables_dir))


def run_delay_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with its delay class."""
    return delay_labels(flights_table(spark, tables_dir))


def run_month_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with two-character month and day text."""
    return with_month_day(flights_table(spark, tables_dir))


def run_typed_date(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Every flight with a real date in ``year``."""
    return with_date(flights_table(spark, tables_dir), year)


def run_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and delay statistics per route."""
    return route_stats(flights_table(spark, tables_dir))


def run_reachable_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reachable airport pair with the fewest hops."""
    return reachable_airports(flights_table(spark, tables_dir))


def run_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of a delay classifier trained on days 1-24."""
    return delay_model(flights_table(spark, tables_dir))


def run_json_snappy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights written as Snappy JSON Lines and read back."""
    return json_snappy_roundtrip(flights_table(spark, tables_dir), scratch_path(spark, "flights_json_snappy"))


def run_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights with month and day text written as JSON Lines, LZ4 JSON Lines and Parquet."""
    return export_flights(with_month_day(flights_table(spark, tables_dir)), scratch_path(spark, "flights_export"))


def saved_flights_table(spark: SparkSession, tables_dir: str) -> str:
    """Save the flights with month and day text as a catalog table at an explicit path; return its name.

    The table is saved once for an application and folder, and jobs that ask for it later share it.
    """
    folder = hashlib.sha256(f"{spark.sparkContext.applicationId} {tables_dir}".encode()).hexdigest()
    name = f"flights_{folder[:12]}"
    if not spark.catalog.tableExists(name):
        save_table(with_month_day(flights_table(spark, tables_dir)), name, scratch_path(spark, "flights_table"))
    return name


def run_period_top_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five longest ORD delays of 1-15 March, from the saved catalog table."""
    name = saved_flights_table(spark, tables_dir)
    return period_top_delays(spark, name, view=f"{name}_top_delays")


def run_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the saved flights catalog table."""
    return list_columns(spark, saved_flights_table(spark, tables_dir))


def run_origin_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-departure share per origin and departure hour."""
    return origin_delay_profile(flights_table(spark, tables_dir))


def run_route_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay per route and month, with the change from the month before."""
    return route_delay_trend(flights_table(spark, tables_dir))


def run_airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and their mean delays per airport."""
    return airport_traffic(flights_table(spark, tables_dir))
