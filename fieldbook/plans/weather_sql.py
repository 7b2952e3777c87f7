"""Expected-answer SQL (DuckDB dialect) stating what the weather queries return.

Each constant is a complete query over a view ``weather_lines(value)``.  They
restate the parsing rules independently of the Spark code -- plain
``substr``/``TRY_CAST`` over the raw text -- and are what the tests compare
the Spark results with.  Approximate answers (quantile sketches) have no
entry here; their tests check rank bounds instead.
"""

from __future__ import annotations


def _text(start: int, length: int, name: str) -> str:
    end = start + length - 1
    return f"CASE WHEN length(value) >= {end} THEN substr(value, {start}, {length}) END AS {name}"


def _number(start: int, length: int, name: str, sql_type: str = "INTEGER", divisor: int | None = None) -> str:
    end = start + length - 1
    raw = f"substr(value, {start}, {length})"
    value = f"TRY_CAST({raw} AS INTEGER)"
    if divisor:
        value = f"CAST({value} AS DOUBLE) / {divisor}"
    elif sql_type != "INTEGER":
        value = f"CAST({value} AS {sql_type})"
    return f"CASE WHEN length(value) >= {end} AND regexp_matches({raw}, '^[+-]?[0-9]+$') THEN {value} END AS {name}"


_DATE = (
    "CASE WHEN length(value) >= 23 AND regexp_matches(substr(value, 16, 8), '^[0-9]{8}$') "
    "THEN CAST(try_strptime(substr(value, 16, 8), '%Y%m%d') AS DATE) END AS ObservationDate"
)

_COLUMNS = ",\n    ".join(
    [
        _text(5, 6, "WeatherStation"),
        _text(11, 5, "WBAN"),
        _DATE,
        _number(24, 4, "ObservationHour"),
        _number(29, 6, "Latitude", divisor=1000),
        _number(35, 7, "Longitude", divisor=1000),
        _number(47, 5, "Elevation"),
        _number(61, 3, "WindDirection"),
        _number(64, 1, "WDQualityCode"),
        _number(71, 5, "SkyCeilingHeight"),
        _number(76, 1, "SCQualityCode"),
        _number(79, 6, "VisibilityDistance"),
        _number(86, 1, "VDQualityCode"),
        _number(88, 5, "AirTemperature", divisor=10),
        _number(93, 1, "ATQualityCode"),
        _number(94, 5, "DewPoint", sql_type="FLOAT"),
        _number(99, 1, "DPQualityCode"),
        _number(100, 5, "AtmosphericPressure", divisor=10),
        _number(105, 1, "APQualityCode"),
    ]
)

# Non-blank raw lines.
NONBLANK_LINES = r"SELECT value FROM weather_lines WHERE regexp_matches(value, '\S')"

# The typed observation table as a CTE prefix: ``WITH typed AS (...)``.
TYPED_CTE = f"WITH lines AS ({NONBLANK_LINES}),\ntyped AS (\n  SELECT\n    {_COLUMNS}\n  FROM lines\n)\n"

TYPED_OBSERVATIONS = TYPED_CTE + "SELECT * FROM typed"

DEDUPED_OBSERVATIONS = (
    f"WITH lines AS (SELECT DISTINCT value FROM ({NONBLANK_LINES})),\n"
    f"typed AS (\n  SELECT\n    {_COLUMNS}\n  FROM lines\n)\nSELECT * FROM typed"
)

LOW_VISIBILITY_DAYS = TYPED_CTE + """
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS ObsYear,
       count(WeatherStation) AS CountWeatherStation
FROM (SELECT DISTINCT WeatherStation, ObservationDate FROM typed WHERE VisibilityDistance < 200) pairs
GROUP BY 1, 2
"""

FEBRUARY_COUNTS = TYPED_CTE + """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS NoOfRecords
FROM typed WHERE month(ObservationDate) = 2 GROUP BY 1
"""

FEBRUARY_MEAN = TYPED_CTE + """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, avg(AirTemperature) AS AvgAirTemperature
FROM typed WHERE month(ObservationDate) = 2 AND AirTemperature > -999 AND AirTemperature < 999 GROUP BY 1
"""

FEBRUARY_STDDEV = TYPED_CTE + """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, stddev_samp(AirTemperature) AS Standard_deviation
FROM typed WHERE month(ObservationDate) = 2 AND AirTemperature > -999 AND AirTemperature < 999 GROUP BY 1
"""

STATION_FEBRUARY_MEAN = TYPED_CTE + """
SELECT WeatherStation, avg(AirTemperature) AS AverageTemperature
FROM typed WHERE month(ObservationDate) = 2 GROUP BY 1
"""

# Exact lower median; equals the sketch answer whenever a group has at most 10000 values.
FEBRUARY_MEDIAN = TYPED_CTE + """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, quantile_disc(AirTemperature, 0.5) AS Median_Air_Temp
FROM typed WHERE month(ObservationDate) = 2 AND AirTemperature IS NOT NULL GROUP BY 1
"""

YEARLY_MAX = TYPED_CTE + """
SELECT max(WeatherStation) AS MaxWeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year,
       max(AirTemperature) AS MaxAirTemperature
FROM typed
WHERE TRY_CAST(WeatherStation AS INTEGER) <> 999999 AND AirTemperature IS NOT NULL AND AirTemperature <> 999.9
GROUP BY 2
"""

FEBRUARY_BY_RANGES = TYPED_CTE + """
SELECT * FROM typed WHERE month(ObservationDate) = 2 AND year(ObservationDate) BETWEEN 1930 AND 2023
"""

NULL_SENTINELS = TYPED_CTE + """
SELECT WeatherStation, WBAN, ObservationDate, ObservationHour,
       CASE WHEN Latitude <> 99.999 THEN Latitude END AS Latitude,
       CASE WHEN Longitude <> 999.999 THEN Longitude END AS Longitude,
       CASE WHEN Elevation <> 9999 THEN Elevation END AS Elevation,
       CASE WHEN WindDirection <> 999 THEN WindDirection END AS WindDirection,
       WDQualityCode,
       CASE WHEN SkyCeilingHeight <> 99999 THEN SkyCeilingHeight END AS SkyCeilingHeight,
       SCQualityCode,
       CASE WHEN VisibilityDistance <> 999999 THEN VisibilityDistance END AS VisibilityDistance,
       VDQualityCode,
       CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END AS AirTemperature,
       ATQualityCode,
       CASE WHEN DewPoint <> 9999 THEN DewPoint END AS DewPoint,
       DPQualityCode,
       CASE WHEN AtmosphericPressure <> 9999.9 THEN AtmosphericPressure END AS AtmosphericPressure,
       APQualityCode
FROM typed
"""

FEBRUARY_SUMMARY = (
    "WITH clean AS (" + NULL_SENTINELS + ")\n"
    """SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS NoOfRecords,
       avg(AirTemperature) AS AvgAirTemperature,
       quantile_disc(AirTemperature, 0.5) AS MedianAirTemperature,
       stddev_samp(AirTemperature) AS StdDevAirTemperature
FROM clean WHERE month(ObservationDate) = 2 GROUP BY 1
"""
)

QUALITY_PROFILE = NONBLANK_LINES.join(["WITH lines AS (", ")\n"]) + """
SELECT field, code, count(*) AS lines FROM (
  SELECT 'WindDirection' AS field, CASE WHEN length(value) >= 64 THEN substr(value, 64, 1) END AS code FROM lines
  UNION ALL SELECT 'SkyCeilingHeight', CASE WHEN length(value) >= 76 THEN substr(value, 76, 1) END FROM lines
  UNION ALL SELECT 'VisibilityDistance', CASE WHEN length(value) >= 86 THEN substr(value, 86, 1) END FROM lines
  UNION ALL SELECT 'AirTemperature', CASE WHEN length(value) >= 93 THEN substr(value, 93, 1) END FROM lines
  UNION ALL SELECT 'DewPoint', CASE WHEN length(value) >= 99 THEN substr(value, 99, 1) END FROM lines
  UNION ALL SELECT 'AtmosphericPressure', CASE WHEN length(value) >= 105 THEN substr(value, 105, 1) END FROM lines
) codes GROUP BY 1, 2
"""

_INTEGER_TEXT = "'^[+-]?[0-9]+$'"

QUARANTINE_MALFORMED = NONBLANK_LINES.join(["WITH lines AS (", ")\n"]) + f"""
SELECT value, reason FROM (
  SELECT value,
    CASE
      WHEN length(value) < 105 THEN 'short'
      WHEN NOT regexp_matches(substr(value, 16, 8), '^[0-9]{{8}}$')
           OR try_strptime(substr(value, 16, 8), '%Y%m%d') IS NULL THEN 'bad_date'
      WHEN NOT (regexp_matches(substr(value, 24, 4), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 29, 6), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 35, 7), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 47, 5), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 61, 3), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 71, 5), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 79, 6), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 88, 5), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 94, 5), {_INTEGER_TEXT})
            AND regexp_matches(substr(value, 100, 5), {_INTEGER_TEXT})) THEN 'bad_number'
    END AS reason
  FROM lines
) classified WHERE reason IS NOT NULL
"""

STATION_DAILY_SUMMARY = TYPED_CTE + """
SELECT WeatherStation, WBAN, ObservationDate, count(*) AS observations,
       count(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) AS valid_temps,
       min(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) AS min_temp,
       max(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) AS max_temp,
       avg(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) AS mean_temp
FROM typed WHERE ObservationDate IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_CLIMATOLOGY = TYPED_CTE + """
SELECT WeatherStation, WBAN, CAST(month(ObservationDate) AS INTEGER) AS Month,
       count(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) AS valid_temps,
       avg(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) AS mean_temp
FROM typed WHERE ObservationDate IS NOT NULL GROUP BY 1, 2, 3
"""

TEMPERATURE_ANOMALY = TYPED_CTE + """
, valid AS (
  SELECT WeatherStation, WBAN, CAST(year(ObservationDate) AS INTEGER) AS Year,
         CAST(month(ObservationDate) AS INTEGER) AS Month, AirTemperature AS t
  FROM typed WHERE ObservationDate IS NOT NULL AND AirTemperature <> 999.9
), monthly AS (
  SELECT WeatherStation, WBAN, Year, Month, avg(t) AS mean_temp FROM valid GROUP BY 1, 2, 3, 4
), climate AS (
  SELECT WeatherStation, WBAN, Month, avg(t) AS climate_mean FROM valid GROUP BY 1, 2, 3
)
SELECT m.WeatherStation, m.WBAN, m.Year, m.Month, m.mean_temp, c.climate_mean, m.mean_temp - c.climate_mean AS anomaly
FROM monthly m JOIN climate c USING (WeatherStation, WBAN, Month)
"""

STATION_COVERAGE = TYPED_CTE + """
SELECT WeatherStation, WBAN, CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS observations,
       count(DISTINCT ObservationDate) AS days,
       count(CASE WHEN AirTemperature <> 999.9 THEN AirTemperature END) / count(*) AS valid_temp_share
FROM typed WHERE ObservationDate IS NOT NULL GROUP BY 1, 2, 3
"""

HOTTEST_STATION_DAYS = TYPED_CTE + """
, daily AS (
  SELECT WeatherStation, WBAN, ObservationDate, max(AirTemperature) AS max_temp
  FROM typed WHERE ObservationDate IS NOT NULL AND AirTemperature <> 999.9 GROUP BY 1, 2, 3
), ranked AS (
  SELECT CAST(year(ObservationDate) AS INTEGER) AS Year,
         CAST(row_number() OVER (PARTITION BY year(ObservationDate)
              ORDER BY max_temp DESC, WeatherStation, WBAN, ObservationDate) AS INTEGER) AS rank,
         WeatherStation, WBAN, ObservationDate, max_temp
  FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
"""

# Exact distinct counts; the sketch is exact in this range and within a few tenths of a percent above it.
APPROX_DISTINCT_STATIONS = TYPED_CTE + """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(DISTINCT (WeatherStation, WBAN)) AS stations
FROM typed WHERE ObservationDate IS NOT NULL GROUP BY 1
"""

OBSERVATION_UPSERT = f"""
WITH lines AS ({NONBLANK_LINES}),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY WeatherStation, WBAN, ObservationDate, ObservationHour
                               ORDER BY line DESC) AS pick
  FROM (SELECT {_COLUMNS}, value AS line FROM lines) parsed
  WHERE WeatherStation IS NOT NULL AND WBAN IS NOT NULL AND ObservationDate IS NOT NULL
        AND ObservationHour IS NOT NULL
)
SELECT * EXCLUDE (pick, line) FROM keyed WHERE pick = 1
"""

PARTITIONED_STORE = TYPED_CTE + """
SELECT *, CAST(year(ObservationDate) AS INTEGER) AS ObsYear, CAST(month(ObservationDate) AS INTEGER) AS ObsMonth
FROM typed
"""

MONTHLY_SUMMARY = (
    "WITH clean AS (" + NULL_SENTINELS + ")\n"
    """SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       count(*) AS NoOfRecords, avg(AirTemperature) AS AvgAirTemperature,
       quantile_disc(AirTemperature, 0.5) AS MedianAirTemperature,
       stddev_samp(AirTemperature) AS StdDevAirTemperature
FROM clean WHERE ObservationDate IS NOT NULL GROUP BY 1, 2
"""
)

STATION_CATALOG = (
    "WITH clean AS (" + NULL_SENTINELS + ")\n"
    """SELECT WeatherStation, WBAN, count(*) AS observations, min(ObservationDate) AS first_date,
       max(ObservationDate) AS last_date, min(Latitude) AS latitude, min(Longitude) AS longitude,
       min(Elevation) AS elevation,
       (min(Latitude) IS NOT DISTINCT FROM max(Latitude)) AND (min(Longitude) IS NOT DISTINCT FROM max(Longitude))
         AND (min(Elevation) IS NOT DISTINCT FROM max(Elevation)) AS fixed_position
FROM clean GROUP BY 1, 2
"""
)

STATION_GAPS = TYPED_CTE + """
, days AS (SELECT DISTINCT WeatherStation, WBAN, ObservationDate AS d FROM typed WHERE ObservationDate IS NOT NULL)
, steps AS (
  SELECT *, CAST(d - lag(d) OVER (PARTITION BY WeatherStation, WBAN ORDER BY d) - 1 AS INTEGER) AS gap,
         lag(d) OVER (PARTITION BY WeatherStation, WBAN ORDER BY d) + 1 AS missing_from
  FROM days
)
, marked AS (SELECT *, max(gap) OVER (PARTITION BY WeatherStation, WBAN) AS longest FROM steps)
SELECT WeatherStation, WBAN, min(d) AS first_date, max(d) AS last_date, count(*) AS observed_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days,
       CAST(min(CASE WHEN gap = longest AND gap > 0 THEN missing_from END) AS DATE) AS gap_start
FROM marked GROUP BY 1, 2
"""

WIND_SECTORS = TYPED_CTE + """,
counted AS (
    SELECT WeatherStation, WBAN, (WindDirection % 360) // 45 * 45 AS sector FROM typed WHERE WindDirection BETWEEN 0 AND 360
),
stations AS (SELECT WeatherStation, WBAN, count(*) AS total FROM counted GROUP BY ALL)
SELECT s.WeatherStation, s.WBAN, CAST(r.start AS INTEGER) AS sector_start, count(c.sector) AS readings, count(c.sector) / s.total AS share
FROM stations s CROSS JOIN range(0, 360, 45) r(start)
LEFT JOIN counted c ON c.WeatherStation = s.WeatherStation AND c.WBAN = s.WBAN AND c.sector = r.start
GROUP BY s.WeatherStation, s.WBAN, r.start, s.total
"""
