"""Expected-answer SQL (DuckDB dialect) for the bike-trip queries, over a view ``bike_trips``."""

_TRIPS = "(SELECT DISTINCT * FROM bike_trips)"

DEDUPE = f"SELECT * FROM {_TRIPS} t"

DAILY_COUNTS = f"""
SELECT CAST(try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS DATE) AS trip_date, count(*) AS trips,
       avg(tripduration) AS mean_duration
FROM {_TRIPS} t WHERE try_strptime(starttime, '%-m/%-d/%Y %-H:%M') IS NOT NULL GROUP BY 1
"""

STATION_USAGE = f"""
WITH t AS {_TRIPS},
ends AS (
  SELECT from_station_id AS station_id, 1 AS d, 0 AS a FROM t
  UNION ALL SELECT to_station_id, 0, 1 FROM t
)
SELECT CAST(station_id AS INTEGER) AS station_id, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(a) AS BIGINT) AS arrivals
FROM ends GROUP BY 1
"""

DURATION_BY_USERTYPE = f"""
SELECT usertype, gender, count(*) AS trips, avg(tripduration) AS mean_duration,
       stddev_samp(tripduration) AS stddev_duration
FROM {_TRIPS} t GROUP BY 1, 2
"""

BIKE_IDLE_TIME = f"""
WITH t AS (
  SELECT trip_id, bikeid, try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS s,
         try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') AS e
  FROM {_TRIPS} d
), v AS (
  SELECT *, CAST(s AS DATE) AS trip_date FROM t WHERE s IS NOT NULL AND e IS NOT NULL
), steps AS (
  SELECT *, lag(e) OVER (PARTITION BY bikeid, trip_date ORDER BY s, trip_id) AS prev_e FROM v
)
SELECT bikeid, trip_date, count(*) AS trips,
       CAST(sum(epoch(e) - epoch(s)) / 60 AS DOUBLE) AS ride_minutes,
       CAST(coalesce(sum(greatest(0, (epoch(s) - epoch(prev_e)) / 60)), 0) AS DOUBLE) AS idle_minutes
FROM steps GROUP BY 1, 2
"""

BIKE_RELOCATIONS = f"""
WITH t AS (
  SELECT trip_id, bikeid, from_station_id AS here, to_station_id, try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS s FROM {_TRIPS} d
), steps AS (
  SELECT here, lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY s, trip_id) AS before FROM t WHERE s IS NOT NULL
), ends AS (
  SELECT before AS station_id, 1 AS o FROM steps WHERE before <> here UNION ALL SELECT here, 0 FROM steps WHERE before <> here
)
SELECT station_id, CAST(sum(o) AS BIGINT) AS moved_out, CAST(sum(1 - o) AS BIGINT) AS moved_in FROM ends GROUP BY 1
"""

DAILY_PEAK = f"""
WITH t AS (
  SELECT try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS s, try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') AS e FROM {_TRIPS} d
), v AS (
  SELECT * FROM t WHERE s < e
), moments AS (
  SELECT s AS m FROM v UNION
  SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MINUTE, INTERVAL 1 DAY)) FROM v
), counted AS (
  SELECT m, count(*) AS trips FROM moments JOIN v ON v.s <= m AND v.e > m GROUP BY m
)
SELECT CAST(m AS DATE) AS day, max(trips) AS peak, strftime(arg_max(m, (trips, -epoch(m))), '%H:%M') AS peak_time FROM counted GROUP BY 1
"""
