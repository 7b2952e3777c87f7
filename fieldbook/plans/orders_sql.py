"""Expected-answer SQL (DuckDB dialect) of the order queries, over views of their tables."""

REVENUE_LEVELS = """
WITH known AS (
  SELECT n_name AS nation, c_mktsegment AS segment, CAST(year(o_orderdate) AS INTEGER) AS year, o_totalprice
  FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
)
SELECT nation, segment, year, grouping(nation) = 1 AS all_nations, grouping(segment) = 1 AS all_segments,
       grouping(year) = 1 AS all_years, count(*) AS orders, CAST(sum(o_totalprice) AS DOUBLE) AS revenue
FROM known GROUP BY CUBE (nation, segment, year)
"""

PART_PAIRS = """
WITH items AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS part FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT a.part AS part_a, b.part AS part_b, count(*) AS orders
FROM items a JOIN items b ON a.o = b.o AND a.part < b.part GROUP BY 1, 2 HAVING count(*) >= 2
"""
