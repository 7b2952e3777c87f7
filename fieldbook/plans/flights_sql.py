"""Expected-answer SQL (DuckDB dialect) for the flight queries, over a view ``flight_delays``."""

LONG_DISTANCE = "SELECT distance, origin, destination FROM flight_delays WHERE distance > 1000"

ROUTE_DELAYS = """
SELECT date, delay, origin, destination FROM flight_delays
WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120
ORDER BY delay DESC, date, distance LIMIT 10
"""

DELAY_LABELS = """
SELECT delay, origin, destination,
  CASE WHEN delay > 360 THEN 'Very Long Delays'
       WHEN delay > 120 AND delay < 360 THEN 'Long Delays'
       WHEN delay > 60 AND delay < 120 THEN 'Short Delays'
       WHEN delay > 0 AND delay < 60 THEN 'Tolerable Delays'
       WHEN delay = 0 THEN 'No Delays'
       ELSE 'Early' END AS Flight_Delays
FROM flight_delays
"""

_DEPARTURE = "CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime('1970' || date, '%Y%m%d%H%M') END"

MONTH_DAY = f"""
SELECT date, delay, distance, origin, destination,
       strftime({_DEPARTURE}, '%m') AS dateMonth, strftime({_DEPARTURE}, '%d') AS dateDay
FROM flight_delays
"""

TYPED_DATE = """
SELECT date, delay, distance, origin, destination,
       CASE WHEN regexp_matches(substr(date, 1, 4), '^[0-9]{4}$')
            THEN CAST(try_strptime('2020' || substr(date, 1, 4), '%Y%m%d') AS DATE) END AS flight_date
FROM flight_delays
"""

PERIOD_TOP_DELAYS = f"""
WITH md AS ({MONTH_DAY})
SELECT dateMonth, dateDay, delay, origin, destination FROM md
WHERE origin = 'ORD' AND TRY_CAST(dateMonth AS INTEGER) = 3 AND TRY_CAST(dateDay AS INTEGER) BETWEEN 1 AND 15
ORDER BY delay DESC NULLS LAST, dateDay, dateMonth, destination LIMIT 5
"""

ROUTE_STATS = """
SELECT origin, destination, count(*) AS flights, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM flight_delays GROUP BY 1, 2
"""

REACHABLE_AIRPORTS = """
WITH RECURSIVE routes AS (
  SELECT DISTINCT origin, destination FROM flight_delays WHERE origin <> destination
), walk(origin, destination, hops) AS (
  SELECT origin, destination, 1 FROM routes
  UNION
  SELECT w.origin, r.destination, w.hops + 1
  FROM walk w JOIN routes r ON w.destination = r.origin
  WHERE w.hops < (SELECT count(DISTINCT a) FROM (SELECT origin AS a FROM routes UNION SELECT destination FROM routes))
)
SELECT origin, destination, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE origin <> destination GROUP BY 1, 2
"""

FLIGHT_ROWS = "SELECT date, delay, distance, origin, destination FROM flight_delays"

ORIGIN_EXTRACT = f"WITH md AS ({MONTH_DAY}) SELECT * FROM md WHERE origin = 'ORD'"

LIST_COLUMNS = """
SELECT * FROM (VALUES ('date', 'string', 1), ('delay', 'int', 2), ('distance', 'int', 3), ('origin', 'string', 4),
  ('destination', 'string', 5), ('dateMonth', 'string', 6), ('dateDay', 'string', 7)) t(col_name, data_type, position)
"""

ORIGIN_DELAY_PROFILE = """
WITH t AS (
  SELECT origin, delay,
         CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime('2000' || date, '%Y%m%d%H%M') END AS ts
  FROM flight_delays
)
SELECT origin, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS flights, count(delay) AS known_delays,
       avg(CASE WHEN delay IS NOT NULL THEN CAST(delay > 60 AS INTEGER) END) AS late_share
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ROUTE_DELAY_TREND = """
WITH m AS (
  SELECT origin, destination, CAST(substr(date, 1, 2) AS INTEGER) AS month, count(*) AS flights, avg(delay) AS mean_delay
  FROM flight_delays
  WHERE regexp_matches(date, '^[0-9]{8}$') AND try_strptime('2000' || date, '%Y%m%d%H%M') IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT a.origin, a.destination, a.month, a.flights, a.mean_delay, a.mean_delay - b.mean_delay AS change
FROM m a LEFT JOIN m b ON a.origin = b.origin AND a.destination = b.destination AND b.month = a.month - 1
"""

AIRPORT_TRAFFIC = """
WITH ends AS (
  SELECT origin AS airport, 1 AS dep, delay AS dep_delay, CAST(NULL AS INTEGER) AS arr_delay FROM flight_delays
  UNION ALL
  SELECT destination, 0, CAST(NULL AS INTEGER), delay FROM flight_delays
)
SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, avg(dep_delay) AS mean_departure_delay,
       CAST(count(*) - sum(dep) AS BIGINT) AS arrivals, avg(arr_delay) AS mean_arrival_delay
FROM ends GROUP BY 1
"""
