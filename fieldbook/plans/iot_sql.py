"""Expected-answer SQL (DuckDB dialect) for the IoT queries, over a view ``iot_readings``."""

LOW_BATTERY = "SELECT device_name, battery_level FROM iot_readings WHERE battery_level < 3"

CO2_BY_COUNTRY = "SELECT cn, avg(c02_level) AS av_co2_level FROM iot_readings GROUP BY 1"

SENSOR_RANGES = """
SELECT min(temp) AS min_temperature, max(temp) AS max_temperature,
       min(battery_level) AS min_batteryLevel, max(battery_level) AS max_batteryLevel,
       min(c02_level) AS min_co2, max(c02_level) AS max_co2,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM iot_readings
"""

COUNTRY_AVERAGES = """
SELECT cn, avg(temp) AS av_temperature, avg(c02_level) AS av_co2_level, avg(humidity) AS av_humidity
FROM iot_readings GROUP BY 1
"""

DEDUPE_READINGS = """
SELECT DISTINCT device_id, device_name, ip, cca2, cca3, cn, latitude, longitude, scale, temp, humidity,
       battery_level, c02_level, lcd, "timestamp"
FROM iot_readings
"""

DEVICE_LATEST = """
SELECT * EXCLUDE (pick) FROM (
  SELECT device_id, device_name, ip, cca2, cca3, cn, latitude, longitude, scale, temp, humidity,
         battery_level, c02_level, lcd, "timestamp",
         row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC NULLS LAST, temp DESC NULLS LAST,
           humidity DESC NULLS LAST, battery_level DESC NULLS LAST, c02_level DESC NULLS LAST,
           lcd DESC NULLS LAST) AS pick
  FROM iot_readings
) ranked WHERE pick = 1
"""

COUNTRY_HOURLY = """
WITH r AS (SELECT cn, temp, c02_level, make_timestamp("timestamp" * 1000) AS t FROM iot_readings)
SELECT cn, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings, avg(temp) AS avg_temp, avg(c02_level) AS avg_co2
FROM r GROUP BY 1, 2, 3
"""

FIRST_LOW_BATTERY = """
SELECT device_id, device_name, battery_level, make_timestamp("timestamp" * 1000) AS alert_time FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", battery_level) AS pick
  FROM iot_readings WHERE battery_level < 3
) t WHERE pick = 1
"""

DEVICE_GAPS = """
WITH steps AS (
  SELECT device_id, "timestamp" AS t,
         "timestamp" - lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS gap,
         lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS prev
  FROM iot_readings
), marked AS (SELECT *, max(gap) OVER (PARTITION BY device_id) AS longest FROM steps)
SELECT device_id, count(*) AS readings, make_timestamp(min(t) * 1000) AS first_reading,
       make_timestamp(max(t) * 1000) AS last_reading, coalesce(max(gap), 0) AS longest_silence_ms,
       make_timestamp(min(CASE WHEN gap = longest THEN prev END) * 1000) AS silence_start
FROM marked GROUP BY 1
"""

COUNTRY_DAILY_BATTERY = """
SELECT cn, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS readings,
       avg(CAST(battery_level < 3 AS INTEGER)) AS low_battery_share
FROM iot_readings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

NEAR_DEVICES = """
WITH placed AS (
  SELECT device_id, radians(latitude) AS lat, radians(longitude) AS lon FROM iot_readings
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, latitude DESC, longitude DESC) = 1
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
  SELECT a.device_id AS device_a, b.device_id AS device_b, 2 * 6371 * asin(sqrt(least(1.0,
         pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS km
  FROM placed a JOIN placed b ON a.device_id < b.device_id
)
SELECT * FROM pairs WHERE km <= 100
"""
