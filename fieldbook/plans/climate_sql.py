"""Expected-answer SQL (DuckDB dialect) of the climate queries, over a view ``weather_lines(value)``."""

from fieldbook.plans.weather_sql import TYPED_CTE

GLOBAL_ANOMALY = TYPED_CTE + """
, means AS (
  SELECT Latitude, Longitude, year(ObservationDate) AS y, month(ObservationDate) AS m, avg(AirTemperature) AS mean
  FROM typed
  WHERE ObservationDate IS NOT NULL AND AirTemperature <> 999.9
    AND Latitude >= -90 AND Latitude < 90 AND Longitude >= -180 AND Longitude < 180
  GROUP BY ALL
), norms AS (
  SELECT Latitude, Longitude, m, avg(mean) AS norm FROM means GROUP BY ALL HAVING count(*) > 1
), boxes AS (
  SELECT y, m, floor(Latitude / 5) AS south, floor(Longitude / 5) AS west, count(*) AS sites, avg(mean - norm) AS anomaly
  FROM means JOIN norms USING (Latitude, Longitude, m) GROUP BY ALL
)
SELECT CAST(y AS INTEGER) AS Year, CAST(m AS INTEGER) AS Month, CAST(sum(sites) AS BIGINT) AS sites, count(*) AS boxes,
       sum(cos(radians(south * 5 + 2.5)) * anomaly) / sum(cos(radians(south * 5 + 2.5))) AS anomaly
FROM boxes GROUP BY y, m
"""

DEWPOINT_SPREAD = TYPED_CTE + """
SELECT WeatherStation, WBAN, CAST(month(ObservationDate) AS INTEGER) AS Month, count(*) AS readings,
       avg(AirTemperature - CAST(DewPoint AS DOUBLE) / 10) AS mean_spread
FROM typed WHERE ObservationDate IS NOT NULL AND AirTemperature <> 999.9 AND DewPoint <> 9999 GROUP BY 1, 2, 3
"""

STATION_TRENDS = TYPED_CTE + """
, means AS (
  SELECT WeatherStation, WBAN, year(ObservationDate) AS y, month(ObservationDate) AS m, avg(AirTemperature) AS mean
  FROM typed WHERE ObservationDate IS NOT NULL AND AirTemperature <> 999.9 GROUP BY ALL
), norms AS (
  SELECT WeatherStation, WBAN, m, avg(mean) AS norm FROM means GROUP BY ALL HAVING count(*) > 1
), anomalies AS (
  SELECT WeatherStation, WBAN, y + m / 12.0 AS t, mean - norm AS a FROM means JOIN norms USING (WeatherStation, WBAN, m)
), slopes AS (
  SELECT WeatherStation, WBAN, median((later.a - earlier.a) / (later.t - earlier.t)) * 10 AS trend
  FROM anomalies earlier JOIN anomalies later USING (WeatherStation, WBAN) WHERE earlier.t < later.t GROUP BY ALL
)
SELECT WeatherStation, WBAN, count(*) AS months, any_value(trend) AS trend
FROM anomalies JOIN slopes USING (WeatherStation, WBAN) GROUP BY ALL
"""
