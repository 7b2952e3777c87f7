"""Fire, flight, IoT, candy and trip jobs against their expected-answer SQL, plus edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import candy, candy_sql, fire, fire_sql, flights, flights_sql, iot, iot_sql, trips, trips_sql
from tests.compare import assert_same_rows, check_against_sql, data_dir, duck_rows, spark_rows

CASES = [
    (fire.run_call_types, fire_sql.CALL_TYPES),
    (fire.run_calls_by_month, fire_sql.CALLS_BY_MONTH),
    (fire.run_calls_by_neighborhood, fire_sql.CALLS_BY_NEIGHBORHOOD),
    (fire.run_worst_delays, fire_sql.WORST_DELAYS),
    (fire.run_calls_by_zip, fire_sql.CALLS_BY_ZIP),
    (fire.run_zip_correlation, fire_sql.ZIP_CORRELATION),
    (fire.run_busiest_week, fire_sql.BUSIEST_WEEK),
    (fire.run_parquet_roundtrip, fire_sql.PARSE_TIMESTAMPS),
    (fire.run_delay_by_battalion, fire_sql.DELAY_BY_BATTALION),
    (fire.run_units_per_incident, fire_sql.UNITS_PER_INCIDENT),
    (fire.run_yearly_type_counts, fire_sql.YEARLY_TYPE_COUNTS),
    (fire.run_city_counts, fire_sql.CITY_COUNTS),
    (fire.run_response_by_hour, fire_sql.RESPONSE_BY_HOUR),
    (fire.run_unit_workload, fire_sql.UNIT_WORKLOAD),
    (fire.run_incident_timeline, fire_sql.INCIDENT_TIMELINE),
    (flights.run_route_delays, flights_sql.ROUTE_DELAYS),
    (flights.run_delay_labels, flights_sql.DELAY_LABELS),
    (flights.run_month_day, flights_sql.MONTH_DAY),
    (flights.run_typed_date, flights_sql.TYPED_DATE),
    (flights.run_route_stats, flights_sql.ROUTE_STATS),
    (flights.run_reachable_airports, flights_sql.REACHABLE_AIRPORTS),
    (flights.run_json_snappy, flights_sql.FLIGHT_ROWS),
    (flights.run_period_top_delays, flights_sql.PERIOD_TOP_DELAYS),
    (flights.run_list_columns, flights_sql.LIST_COLUMNS),
    (flights.run_origin_delay_profile, flights_sql.ORIGIN_DELAY_PROFILE),
    (flights.run_route_delay_trend, flights_sql.ROUTE_DELAY_TREND),
    (flights.run_airport_traffic, flights_sql.AIRPORT_TRAFFIC),
    (iot.run_co2_by_country, iot_sql.CO2_BY_COUNTRY),
    (iot.run_sensor_ranges, iot_sql.SENSOR_RANGES),
    (iot.run_country_averages, iot_sql.COUNTRY_AVERAGES),
    (iot.run_dedupe_readings, iot_sql.DEDUPE_READINGS),
    (iot.run_device_latest, iot_sql.DEVICE_LATEST),
    (iot.run_device_gaps, iot_sql.DEVICE_GAPS),
    (iot.run_country_daily_battery, iot_sql.COUNTRY_DAILY_BATTERY),
    (candy.run_color_share, candy_sql.COLOR_SHARE),
    (trips.run_dedupe, trips_sql.DEDUPE),
    (trips.run_daily_counts, trips_sql.DAILY_COUNTS),
    (trips.run_station_usage, trips_sql.STATION_USAGE),
    (trips.run_duration_by_usertype, trips_sql.DURATION_BY_USERTYPE),
    (trips.run_bike_idle_time, trips_sql.BIKE_IDLE_TIME),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    check_against_sql(job(spark, tables), sql, tables)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candy_totals_from_table(spark, scale):
    tables = data_dir(scale)
    df = candy.counts_table(spark, tables)
    check_against_sql(candy.totals(df), candy_sql.TOTALS, tables)
    check_against_sql(candy.state_totals(df), candy_sql.STATE_TOTALS, tables)
    result, groups = candy.totals_with_group_count(df)
    assert groups == result.count() == len(duck_rows(candy_sql.TOTALS, tables)[1])
    totals = [r["Total"] for r in result.collect() if r["Total"] is not None]
    assert totals == sorted(totals, reverse=True)


def test_candy_exact_text_groups(spark):
    # made-up tallies with case and spacing variants
    df = spark.createDataFrame(
        [("CA", "Blue", 10), ("CA", "Blue ", 5), ("CA", "blue", 1), (None, "Red", None), ("TX", "Red", 3)],
        "State string, Color string, Count int",
    )
    got = {(r[0], r[1]): r[2] for r in candy.totals(df).collect()}
    assert got[("CA", "Blue")] == 10 and got[("CA", "Blue ")] == 5 and got[(None, "Red")] is None
    shares = {r["color"]: (r["total"], r["share"]) for r in candy.color_share(df).collect()}
    assert shares["blue"] == (16, pytest.approx(16 / 19)) and shares["red"] == (3, pytest.approx(3 / 19))


def test_delay_label_boundaries(spark):
    # made-up delays on every class boundary
    df = spark.createDataFrame(
        [(d,) for d in [None, -5, 0, 1, 59, 60, 61, 119, 120, 121, 359, 360, 361]], "delay int"
    )
    open_labels = [r[0] for r in df.select(flights.delay_label(F.col("delay"))).collect()]
    assert open_labels == [
        "Early", "Early", "No Delays", "Tolerable Delays", "Tolerable Delays", "Early", "Short Delays",
        "Short Delays", "Early", "Long Delays", "Long Delays", "Early", "Very Long Delays",
    ]
    closed = [r[0] for r in df.select(flights.delay_label(F.col("delay"), close_gaps=True)).collect()]
    assert closed[0] is None and closed[5] == "Tolerable Delays" and closed[8] == "Short Delays" and closed[11] == "Long Delays"


def test_month_day_and_leap_days(spark):
    # made-up departure texts: leap day, valid, month 13, too short, empty
    df = spark.createDataFrame([("02291200",), ("03071405",), ("13011200",), ("030714",), ("",)], "date string")
    md = [(r["dateMonth"], r["dateDay"]) for r in flights.with_month_day(df).collect()]
    assert md == [(None, None), ("03", "07"), (None, None), (None, None), (None, None)]
    assert flights.with_month_day(df, year=2020).first()["dateDay"] == "29"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on the 1970 spring-forward day does not exist there as a wall-clock time
        dst = spark.createDataFrame([("04260230",)], "date string")
        assert tuple(flights.with_month_day(dst).first())[1:] == ("04", "26")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    dates = [r["flight_date"] for r in flights.with_date(df, 2020).collect()]
    assert dates == [dt.date(2020, 2, 29), dt.date(2020, 3, 7), None, dt.date(2020, 3, 7), None]
    assert flights.with_date(df, 2019).first()["flight_date"] is None


def test_extract_rejects_overlapping_target(spark, tmp_path):
    with pytest.raises(ValueError):
        flights.extract_origin(spark, str(tmp_path / "src"), str(tmp_path / "src" / "ord"))
    with pytest.raises(ValueError):
        flights.extract_origin(spark, str(tmp_path / "src"), str(tmp_path))


def test_extract_origin_roundtrip(spark, tiny, tmp_path):
    source = str(tmp_path / "flights")
    flights.with_month_day(flights.flights_table(spark, tiny)).write.parquet(source)
    got = flights.extract_origin(spark, source, str(tmp_path / "ord"))
    check_against_sql(got, flights_sql.ORIGIN_EXTRACT, tiny)


def test_export_flights(spark, tiny, tmp_path):
    df = flights.with_month_day(flights.flights_table(spark, tiny))
    summary = {r["target"]: r for r in flights.export_flights(df, str(tmp_path)).collect()}
    n = df.count()
    assert {t: r["row_count"] for t, r in summary.items()} == {"json": n, "json_lz4": n, "parquet": n}
    assert any(p.name.endswith(".lz4") for p in (tmp_path / "json_lz4").iterdir())
    back = spark.read.schema(df.schema).json(str(tmp_path / "json_lz4"))
    assert_same_rows(spark_rows(back), spark_rows(df))


def test_json_snappy_files(spark, tiny, tmp_path):
    flights.json_snappy_roundtrip(flights.flights_table(spark, tiny), str(tmp_path / "j")).count()
    assert any(p.name.endswith(".snappy") for p in (tmp_path / "j").iterdir())


def test_zip_correlation_nulls_and_constant(spark):
    # made-up neighbourhood and zip code rows
    base = "Neighborhood string, Zipcode int, CallTypeGroup string"
    const = spark.createDataFrame([("A", 94102, "Fire"), ("B", 94103, "Fire")], base)
    assert fire.zip_correlation(const).first()[0] is None
    rows = [("A", None, "Fire")] * 3 + [("B", 94102, "Fire")] + [("C", 94103, "Fire")] * 2
    df = spark.createDataFrame(rows, base)
    zero = fire.zip_correlation(df).first()[0]
    skip = fire.zip_correlation(df, nulls="skip").first()[0]
    import numpy as np

    assert zero == pytest.approx(np.corrcoef([0, 94102, 94103], [3, 1, 2])[0, 1])
    assert skip == pytest.approx(1.0)


def test_busiest_week_ties_to_lowest(spark):
    # made-up call dates: weeks 1 and 2 of 2018 tie
    df = spark.createDataFrame(
        [("01/02/2018", "A"), ("01/09/2018", "B"), ("12/31/2018", "C")], "CallDate string, City string"
    ).withColumns({"WatchDate": F.col("CallDate"), "AvailableDtTm": F.lit(None).cast("string")})
    assert tuple(fire.busiest_week(df).first()) == (1, 2)


def test_fire_timestamps(spark):
    # made-up call and availability times, one unpadded and one malformed
    df = spark.createDataFrame(
        [("01/05/2018", "01/04/2018", "01/05/2018 01:02:03 PM"), ("1/5/2018", None, "bad")],
        "CallDate string, WatchDate string, AvailableDtTm string",
    )
    rows = fire.with_timestamps(df).collect()
    assert rows[0]["IDate"] == dt.datetime(2018, 1, 5) and rows[0]["AvlDtTS"] == dt.datetime(2018, 1, 5, 13, 2, 3)
    assert rows[1]["IDate"] is None and rows[1]["OnDate"] is None and rows[1]["AvlDtTS"] is None


def test_quantiles_within_rank_bounds(spark, odd):
    df = fire.calls_table(spark, odd)
    got = {r["CallTypeGroup"]: r for r in fire.delay_percentiles(df).collect()}
    values = {}
    for r in df.where(F.col("Delay").isNotNull()).select("CallTypeGroup", "Delay").collect():
        values.setdefault(r[0], []).append(r[1])
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[group]["n_values"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90")]:
            target = max(1, -(-n * int(p * 100) // 100))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[group][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_iot_quantiles_within_rank_bounds(spark, tiny):
    df = iot.readings_table(spark, tiny)
    got = {r["cn"]: r for r in iot.co2_quantiles(df).collect()}
    values = {}
    for r in df.select("cn", "c02_level").collect():
        values.setdefault(r[0], []).append(r[1])
    for cn, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cn]["readings"] == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = max(1, -(-n * int(p * 100) // 100))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[cn][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_schema_modes(spark, tiny, tmp_path):
    path = str(tmp_path / "trips")
    from fieldbook.operators.sinks import write

    write(trips.trips_table(spark, tiny), path, "csv", single_file=True)
    got = {r["mode"]: r for r in trips.compare_schema_modes(spark, path).collect()}
    n = trips.trips_table(spark, tiny).count()
    assert {m: r["row_count"] for m, r in got.items()} == {"inferred": n, "programmatic": n, "ddl": n}
    assert got["programmatic"]["schema"] == got["ddl"]["schema"]
    assert "trip_id:bigint" in got["ddl"]["schema"]


def test_delay_model_learns(spark):
    tables = data_dir("sf0.1")
    row = flights.run_delay_model(spark, tables).first()
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert 0 < row["positive_rate"] < 1
    assert row["auc"] >= 0.58


def test_device_state_upsert_order_independent(spark, odd, tmp_path):
    df = iot.readings_table(spark, odd)
    a, b = df.randomSplit([0.5, 0.5], seed=7)
    root1, root2 = str(tmp_path / "s1"), str(tmp_path / "s2")
    iot.upsert_device_state(spark, root1, a)
    one = iot.upsert_device_state(spark, root1, b)
    iot.upsert_device_state(spark, root2, b)
    iot.upsert_device_state(spark, root2, a)
    two = iot.upsert_device_state(spark, root2, a)
    assert_same_rows(spark_rows(one), spark_rows(two))
    check_against_sql(two, iot_sql.DEVICE_LATEST, odd)


@pytest.mark.parametrize("bucket_ms", [1, 60_000, 86_400_000, 10**13])
def test_device_gaps_do_not_depend_on_buckets(spark, odd, bucket_ms):
    check_against_sql(iot.device_gaps(iot.readings_table(spark, odd), bucket_ms), iot_sql.DEVICE_GAPS, odd)
