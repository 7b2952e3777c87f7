"""Orders of a wholesaler: revenue reports with all subtotals, and parts that sell together.

Tables: ``orders`` (o_orderkey, o_custkey, o_orderdate, o_totalprice), ``lineitem`` (l_orderkey, l_partkey),
``customer`` (c_custkey, c_nationkey, c_mktsegment) and ``nation`` (n_nationkey, n_name).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.session import cut_lineage, read_table

LEVELS = {"nation": "all_nations", "segment": "all_segments", "year": "all_years"}
#: Counting so many pairs takes a task about 200 MB.
PAIRS_PER_TASK = 2_000_000


def revenue_levels(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Orders and revenue per nation, segment and year with the subtotals over any of the three.

    A column that is summed over is NULL and its flag is true, so that a NULL value, which stands for
    one that is missing or unknown, is never taken for a subtotal.  No order is dropped.
    Orders are summed per customer and year before customers are looked up: a customer with very many
    orders joins as a few rows.
    """
    yearly = orders.groupBy("o_custkey", F.year("o_orderdate").alias("year")).agg(F.count("*").alias("orders"), F.sum(F.col("o_totalprice").cast("double")).alias("revenue"))
    named = customers.join(nations, customers["c_nationkey"] == nations["n_nationkey"], "left").select("c_custkey", F.col("n_name").alias("nation"), F.col("c_mktsegment").alias("segment"))
    known = yearly.join(named, yearly["o_custkey"] == named["c_custkey"], "left")
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in LEVELS.items()]
    levels = known.cube(*LEVELS).agg(*flags, F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return levels.select(*LEVELS, *LEVELS.values(), "orders", "revenue")


def part_pairs(lines: DataFrame, min_orders: int = 2, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Pairs of parts that occur together in ``min_orders`` orders or more: part_a, the smaller key, part_b and orders.

    Only parts that occur in that many orders can be in such a pair.  Pairs are listed for all orders but
    the ``min_orders`` - 1 with most parts: a pair that is frequent enough occurs in one of the others too.
    The largest orders are only asked whether they hold the listed pairs, so an order with
    very many parts never lists all of its own.  Orders are dealt to as many tasks as their pairs need,
    about ``pairs_per_task`` each: a task's memory goes by the pairs that it counts, many times its input.
    """
    items = lines.where("l_partkey is not null and l_orderkey is not null").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct()
    frequent = items.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders).select("part")
    items = cut_lineage(items.join(frequent, "part"), "order-parts")
    sizes = cut_lineage(items.groupBy("order").agg(F.count("*").alias("n")), "order-sizes")
    largest = [r["order"] for r in sizes.orderBy(F.desc("n"), "order").limit(min_orders - 1).collect()]
    is_large = F.col("order").isin(largest)
    n_pairs = sizes.where(~is_large).agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(n_pairs / pairs_per_task))
    dealt = items.where(~is_large).repartition(tasks, "order")
    listed = dealt.withColumnRenamed("part", "part_a").join(dealt.withColumnRenamed("part", "part_b"), "order").where("part_a < part_b")
    listed = cut_lineage(listed.groupBy("part_a", "part_b").agg(F.count("*").alias("n")), "part-pairs")
    large = cut_lineage(items.where(is_large), "largest-orders")
    a, b = (large.withColumnRenamed("part", name) for name in ("part_a", "part_b"))
    held = listed.join(a, "part_a").join(b, ["order", "part_b"]).groupBy("part_a", "part_b").agg(F.count("*").alias("more"))
    # The listed pairs are counted already; only those that the largest orders hold change.
    orders = F.col("n") + F.coalesce("more", F.lit(0))
    return listed.join(cut_lineage(held, "held-pairs"), ["part_a", "part_b"], "left").select("part_a", "part_b", orders.alias("orders")).where(F.col("orders") >= min_orders)


def run_revenue_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by nation, market segment and year with all subtotals."""
    return revenue_levels(*[read_table(spark, tables_dir, name) for name in ("orders", "customer", "nation")])


def run_part_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts that are ordered together at least twice."""
    return part_pairs(read_table(spark, tables_dir, "lineitem"))
