"""Declared schemas of the datasets the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed weather observations, in output order.
WEATHER_TYPED = T.StructType(
    [
        T.StructField("WeatherStation", T.StringType()),
        T.StructField("WBAN", T.StringType()),
        T.StructField("ObservationDate", T.DateType()),
        T.StructField("ObservationHour", T.IntegerType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Elevation", T.IntegerType()),
        T.StructField("WindDirection", T.IntegerType()),
        T.StructField("WDQualityCode", T.IntegerType()),
        T.StructField("SkyCeilingHeight", T.IntegerType()),
        T.StructField("SCQualityCode", T.IntegerType()),
        T.StructField("VisibilityDistance", T.IntegerType()),
        T.StructField("VDQualityCode", T.IntegerType()),
        T.StructField("AirTemperature", T.DoubleType()),
        T.StructField("ATQualityCode", T.IntegerType()),
        T.StructField("DewPoint", T.FloatType()),
        T.StructField("DPQualityCode", T.IntegerType()),
        T.StructField("AtmosphericPressure", T.DoubleType()),
        T.StructField("APQualityCode", T.IntegerType()),
    ]
)

WEATHER_COLUMNS = [f.name for f in WEATHER_TYPED.fields]

# Flight departures as exported to CSV: year-less MMddHHmm date text.
FLIGHTS = "date STRING, delay INT, distance INT, origin STRING, destination STRING"

# Bike-share trips, programmatic form.
TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("bikeid", T.IntegerType()),
        T.StructField("tripduration", T.IntegerType()),
        T.StructField("from_station_id", T.IntegerType()),
        T.StructField("from_station_name", T.StringType()),
        T.StructField("to_station_id", T.IntegerType()),
        T.StructField("to_station_name", T.StringType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
    ]
)

# The same trip schema as a DDL string.
TRIPS_DDL = (
    "trip_id BIGINT, starttime STRING, stoptime STRING, bikeid INT, tripduration INT, "
    "from_station_id INT, from_station_name STRING, to_station_id INT, to_station_name STRING, "
    "usertype STRING, gender STRING, birthyear INT"
)

# Fire-department dispatches: 28 columns, one row per unit sent to a call.
FIRE_CALLS = T.StructType(
    [
        T.StructField("RowID", T.StringType()),
        T.StructField("CallNumber", T.LongType()),
        T.StructField("UnitID", T.StringType()),
        T.StructField("IncidentNumber", T.LongType()),
        T.StructField("CallType", T.StringType()),
        T.StructField("CallDate", T.StringType()),
        T.StructField("WatchDate", T.StringType()),
        T.StructField("CallFinalDisposition", T.StringType()),
        T.StructField("AvailableDtTm", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Zipcode", T.IntegerType()),
        T.StructField("Battalion", T.StringType()),
        T.StructField("StationArea", T.StringType()),
        T.StructField("Box", T.StringType()),
        T.StructField("OriginalPriority", T.StringType()),
        T.StructField("Priority", T.StringType()),
        T.StructField("FinalPriority", T.IntegerType()),
        T.StructField("ALSUnit", T.BooleanType()),
        T.StructField("CallTypeGroup", T.StringType()),
        T.StructField("NumAlarms", T.IntegerType()),
        T.StructField("UnitType", T.StringType()),
        T.StructField("UnitSequenceInCallDispatch", T.IntegerType()),
        T.StructField("FirePreventionDistrict", T.StringType()),
        T.StructField("SupervisorDistrict", T.StringType()),
        T.StructField("Neighborhood", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Delay", T.FloatType()),
    ]
)

# IoT device readings, the 15 fields in table order.
IOT_READINGS = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("cca2", T.StringType()),
        T.StructField("cca3", T.StringType()),
        T.StructField("cn", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("scale", T.StringType()),
        T.StructField("temp", T.LongType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("battery_level", T.LongType()),
        T.StructField("c02_level", T.LongType()),
        T.StructField("lcd", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

IOT_COLUMNS = [f.name for f in IOT_READINGS.fields]

# Employees table as held in a relational database.
EMPLOYEES = T.StructType(
    [
        T.StructField("emp_no", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("hire_date", T.DateType()),
    ]
)
