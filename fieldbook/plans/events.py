"""User events: visits, funnels and what came before an error.

Events have ``event_id, ts, user_id, event_type``.  One user may cause a large share of all events,
so no step puts a user's events in order at once.  They are first reduced within half hours, which
can lie on different tasks, and only one row per user and active half hour is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.session import read_table


def events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``events`` table."""
    return read_table(spark, tables_dir, "events")


def half_hour(ts: str = "ts") -> Column:
    """A number for the half hour that ``ts`` lies in, growing with time; wall-clock time, whatever the time zone."""
    return (F.unix_date(F.to_date(ts)) * 48 + F.hour(ts) * 2 + F.floor(F.minute(ts) / 30)).cast("bigint")


def sessions(df: DataFrame) -> DataFrame:
    """Per visit of a user: user_id, session_start, session_end and its number of events.

    A visit ends when 30 minutes or more pass without an event.  Events of one half hour always belong
    together, so each half hour counts as one step.  Events without user or time are left out.
    """
    steps = df.where("user_id is not null and ts is not null").groupBy("user_id", half_hour().alias("half_hour"))
    steps = steps.agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"))
    by_time = Window.partitionBy("user_id").orderBy("half_hour")
    is_new = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= F.expr("interval 30 minutes"), F.lit(True))
    numbered = steps.withColumn("is_new", is_new.cast("int")).withColumn("session", F.sum("is_new").over(by_time))
    visits = numbered.groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"))
    return visits.drop("session")


def funnel(df: DataFrame, steps: tuple[str, str, str] = ("signup", "view", "purchase")) -> DataFrame:
    """Per user with the first of three ``steps``: when each was first reached after the one before it.

    Returns user_id and ``<step>_at`` for each step, NULL if it was not reached.  Events at the same time
    are not after each other.  Events without user, time or type are left out.

    Within a half hour the first times of each step are found for a user who arrives there with no, one or two
    steps done; the half hours of a user then only need to be compared.
    """
    a, b, c = steps
    rows = df.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps)).select("user_id", "ts", "event_type", half_hour().alias("half_hour"))
    here = Window.partitionBy("user_id", "half_hour")
    first = lambda kind, after=None: F.min(F.when((F.col("event_type") == kind) & (F.lit(True) if after is None else F.col("ts") > F.col(after)), F.col("ts")))
    rows = rows.select("*", first(a).over(here).alias("a"), first(b).over(here).alias("b"))
    rows = rows.withColumn("ab", first(b, "a").over(here))
    parts = rows.groupBy("user_id", "half_hour").agg(F.min("a").alias("a"), F.min("b").alias("b"), F.min("ab").alias("ab"), first(c).alias("c"), first(c, "b").alias("bc"), first(c, "ab").alias("abc"))

    user = Window.partitionBy("user_id")
    parts = parts.withColumn("one", F.min(F.when(F.col("a").isNotNull(), F.struct("a", "half_hour"))).over(user)).where("one is not null")
    same, later = F.col("half_hour") == F.col("one.half_hour"), F.col("half_hour") > F.col("one.half_hour")
    second = F.when(same, F.col("ab")).when(later, F.col("b"))
    parts = parts.withColumn("two", F.min(F.when(second.isNotNull(), F.struct(second.alias("ts"), "half_hour"))).over(user))
    third = F.when(F.col("half_hour") > F.col("two.half_hour"), F.col("c")).when(F.col("half_hour") == F.col("two.half_hour"), F.when(same, F.col("abc")).otherwise(F.col("bc")))
    return parts.groupBy("user_id").agg(F.min("one.a").alias(f"{a}_at"), F.min("two.ts").alias(f"{b}_at"), F.min(third).alias(f"{c}_at"))


def latest_before(df: DataFrame, kind: str = "error", cause: str = "click") -> DataFrame:
    """Each ``kind`` event with the same user's latest ``cause`` event before it.

    Returns event_id, user_id, ts, ``<cause>_id`` and ``<cause>_at``, both NULL if there is none.  An event at the same
    time is not before; of several at the latest time the greatest event_id is taken.  Every
    ``kind`` row stays, repeated ones too.
    """
    usable = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    rows = df.where(usable & F.col("event_type").isin(kind, cause)).select("event_id", "user_id", "ts", half_hour().alias("half_hour"), (F.col("event_type") == cause).alias("is_cause"))
    found = F.max(F.when(F.col("is_cause"), F.struct("ts", "event_id")))
    # At equal times the events asked about come first, so that causes at that time are not yet seen.
    so_far = Window.partitionBy("user_id", "half_hour").orderBy("ts", "is_cause").rowsBetween(Window.unboundedPreceding, 0)
    asked = rows.withColumn("here", found.over(so_far)).where("not is_cause")
    earlier = Window.partitionBy("user_id").orderBy("half_hour").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("user_id", "half_hour").agg(found.alias("last"))
    parts = parts.select("user_id", "half_hour", F.max("last").over(earlier).alias("earlier"))
    best = F.coalesce("here", "earlier")
    matched = asked.join(parts, ["user_id", "half_hour"]).select("event_id", "user_id", "ts", best["event_id"].alias(f"{cause}_id"), best["ts"].alias(f"{cause}_at"))
    others = df.where((F.col("event_type") == kind) & ~usable).select("event_id", "user_id", "ts")
    return matched.unionByName(others, allowMissingColumns=True)


def run_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of each user."""
    return sessions(events_table(spark, tables_dir))


def run_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user signed up, first viewed after that, and first purchased after that."""
    return funnel(events_table(spark, tables_dir))


def run_before_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each error with the user's latest click before it."""
    return latest_before(events_table(spark, tables_dir))
