"""Expected-answer SQL (DuckDB dialect) for the fire-call queries, over a view ``fire_calls``."""

_YEAR_SET = "CallType IS NOT NULL AND CallDate LIKE '%2018%'"
_FIRE_GROUP = "CallTypeGroup LIKE 'Fire%'"

PARSE_TIMESTAMPS = """
SELECT *, try_strptime(CallDate, '%m/%d/%Y') AS IDate, try_strptime(WatchDate, '%m/%d/%Y') AS OnDate,
       try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') AS AvlDtTS
FROM fire_calls
"""

CALL_TYPES = f"SELECT DISTINCT CallType FROM fire_calls WHERE {_YEAR_SET}"

CALLS_BY_MONTH = f"""
SELECT CAST(month(try_strptime(CallDate, '%m/%d/%Y')) AS INTEGER) AS month, count(*) AS count
FROM fire_calls WHERE {_YEAR_SET} AND {_FIRE_GROUP} GROUP BY 1
"""

CALLS_BY_NEIGHBORHOOD = f"""
SELECT Neighborhood, count(*) AS count FROM fire_calls
WHERE {_YEAR_SET} AND {_FIRE_GROUP} AND City LIKE '%San Francisco%' GROUP BY 1
"""

WORST_DELAYS = f"SELECT Neighborhood, Delay FROM fire_calls WHERE {_YEAR_SET} AND {_FIRE_GROUP}"

CALLS_BY_ZIP = f"SELECT Neighborhood, Zipcode, count(*) AS num_calls FROM fire_calls WHERE {_FIRE_GROUP} GROUP BY 1, 2"

ZIP_CORRELATION = f"""
WITH g AS ({CALLS_BY_ZIP}),
x AS (SELECT CAST(COALESCE(Zipcode, 0) AS DOUBLE) AS z, CAST(num_calls AS DOUBLE) AS n FROM g)
SELECT CASE WHEN count(*) < 2 OR stddev_samp(z) = 0 OR stddev_samp(n) = 0 THEN NULL
            ELSE covar_samp(z, n) / (stddev_samp(z) * stddev_samp(n)) END AS correlation
FROM x
"""

BUSIEST_WEEK = """
SELECT CAST(weekofyear(d) AS INTEGER) AS week, count(*) AS count
FROM (SELECT try_strptime(CallDate, '%m/%d/%Y') AS d FROM fire_calls) t
WHERE year(d) = 2018 GROUP BY 1 ORDER BY count DESC, week LIMIT 1
"""

DELAY_BY_BATTALION = """
SELECT Battalion, count(DISTINCT CallNumber) AS calls, count(*) AS dispatches,
       avg(Delay) AS mean_delay, max(Delay) AS max_delay
FROM fire_calls GROUP BY 1
"""

UNITS_PER_INCIDENT = """
SELECT IncidentNumber, count(DISTINCT CallNumber) AS calls, count(*) AS units,
       count(DISTINCT UnitID) AS distinct_units, max(NumAlarms) AS max_alarms
FROM fire_calls GROUP BY 1
"""

YEARLY_TYPE_COUNTS = """
SELECT CAST(year(try_strptime(CallDate, '%m/%d/%Y')) AS INTEGER) AS year, CallType,
       count(DISTINCT CallNumber) AS calls, count(*) AS dispatches
FROM fire_calls WHERE try_strptime(CallDate, '%m/%d/%Y') IS NOT NULL GROUP BY 1, 2
"""

CITY_COUNTS = r"""
SELECT lower(regexp_replace(City, '^\s+|\s+$', '', 'g')) AS city, count(*) AS dispatches FROM fire_calls GROUP BY 1
"""

WEEKLY_COUNTS = """
WITH d AS (SELECT try_strptime(CallDate, '%m/%d/%Y') AS d, CallNumber FROM fire_calls)
SELECT CAST(isoyear(d) AS INTEGER) AS year, CAST(week(d) AS INTEGER) AS week,
       count(DISTINCT CallNumber) AS calls, count(*) AS dispatches
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
"""

RESPONSE_BY_HOUR = """
WITH t AS (SELECT try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') AS ts, Delay FROM fire_calls)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS dispatches, count(Delay) AS delays, avg(Delay) AS mean_delay
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

UNIT_WORKLOAD = """
WITH daily AS (
  SELECT UnitID, CAST(year(d) AS INTEGER) AS year, d, count(*) AS n
  FROM (SELECT UnitID, CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) AS d FROM fire_calls) t
  WHERE d IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY UnitID, year) AS dispatches, count(*) OVER (PARTITION BY UnitID, year) AS active_days,
         row_number() OVER (PARTITION BY UnitID, year ORDER BY n DESC, d) AS r
  FROM daily
)
SELECT UnitID, year, CAST(dispatches AS BIGINT) AS dispatches, CAST(active_days AS BIGINT) AS active_days,
       d AS busiest_day, n AS busiest_day_dispatches
FROM ranked WHERE r = 1
"""

INCIDENT_TIMELINE = """
WITH t AS (
  SELECT IncidentNumber, CallNumber, try_strptime(CallDate, '%m/%d/%Y') AS d,
         try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') AS a
  FROM fire_calls
)
SELECT IncidentNumber, count(DISTINCT CallNumber) AS calls, count(*) AS units, min(d) AS first_call,
       max(a) AS last_available, CAST((epoch(max(a)) - epoch(min(d))) / 3600 AS DOUBLE) AS hours_open
FROM t GROUP BY 1
"""

LOAD_BASELINE = """
WITH calls AS (
  SELECT DISTINCT Battalion, CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) AS day, CallNumber FROM fire_calls
), span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM calls),
calendar AS (
  SELECT Battalion, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT Battalion FROM calls WHERE day IS NOT NULL) b, span
), daily AS (
  SELECT c.Battalion, c.day, count(k.CallNumber) AS calls
  FROM calendar c LEFT JOIN calls k ON k.day = c.day AND k.Battalion IS NOT DISTINCT FROM c.Battalion
  GROUP BY 1, 2
), usual AS (
  SELECT *, CASE WHEN day >= (SELECT first_day FROM span) + 28 THEN avg(calls) OVER (
    PARTITION BY Battalion ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS usual_calls
  FROM daily
)
SELECT Battalion, day, calls, usual_calls, calls - usual_calls AS above_usual FROM usual
"""
