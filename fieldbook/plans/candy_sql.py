"""Expected-answer SQL (DuckDB dialect) for the candy queries, over a view ``candy_counts``."""

TOTALS = 'SELECT State, Color, sum("Count") AS Total FROM candy_counts GROUP BY 1, 2'

STATE_TOTALS = "SELECT State, Color, sum(\"Count\") AS Total FROM candy_counts WHERE State = 'CA' GROUP BY 1, 2"

COLOR_SHARE = r"""
WITH per_color AS (
  SELECT lower(regexp_replace(Color, '^\s+|\s+$', '', 'g')) AS color, sum("Count") AS total
  FROM candy_counts WHERE Color IS NOT NULL AND "Count" IS NOT NULL GROUP BY 1
)
SELECT color, CAST(total AS BIGINT) AS total, total / (SELECT sum(total) FROM per_color) AS share FROM per_color
"""
