"""Climate, load, event, order and distance analyses: against their expected-answer SQL, and on small rows made up for these tests."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fieldbook.operators.merge import current_parts, read_parts, upsert_parts
from fieldbook.plans import climate, climate_sql, events, events_sql, fire, fire_sql, iot, iot_sql, orders, orders_sql, trips, trips_sql
from fieldbook.plans.weather import upsert_observations
from fieldbook.schemas import WEATHER_TYPED
from tests.compare import check_against_sql, data_dir

JOBS = [
    (fire.run_load_baseline, fire_sql.LOAD_BASELINE),
    (climate.run_global_anomaly, climate_sql.GLOBAL_ANOMALY),
    (climate.run_dewpoint_spread, climate_sql.DEWPOINT_SPREAD),
    (climate.run_station_trends, climate_sql.STATION_TRENDS),
    (trips.run_bike_relocations, trips_sql.BIKE_RELOCATIONS),
    (trips.run_daily_peak, trips_sql.DAILY_PEAK),
    (events.run_sessions, events_sql.SESSIONS),
    (events.run_funnel, events_sql.FUNNEL),
    (events.run_before_error, events_sql.BEFORE_ERROR),
    (orders.run_revenue_levels, orders_sql.REVENUE_LEVELS),
    (orders.run_part_pairs, orders_sql.PART_PAIRS),
    (iot.run_near_devices, iot_sql.NEAR_DEVICES),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_expected_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    check_against_sql(job(spark, tables), sql, tables, abs_tol=1e-5)


def weather(spark, rows):
    """Observations from (date, latitude, longitude, temperature); all else is NULL."""
    df = spark.createDataFrame(rows, "ObservationDate date, Latitude double, Longitude double, AirTemperature double")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in WEATHER_TYPED])


def test_box_edges_and_sites_with_one_year(spark):
    rows = []
    for latitude, warming in ((4.999, 2.0), (5.0, 4.0), (-90.0, 0.0)):
        rows += [(date(2001, 6, 1), latitude, 0.0, 10.0), (date(2002, 6, 30), latitude, 0.0, 10.0 + warming)]
    rows += [(date(2001, 6, 1), 50.0, 0.0, 30.0), (date(2002, 7, 1), 50.0, 0.0, 30.0)]  # one year for each month
    rows += [(date(2001, 6, 1), 90.0, 0.0, 99.0), (date(2002, 6, 1), 90.0, 0.0, 0.0), (date(2002, 6, 1), 5.0, 0.0, 999.9), (None, 5.0, 0.0, 1.0)]
    got = {(r["Year"], r["Month"]): r for r in climate.global_anomaly(weather(spark, rows)).collect()}
    assert set(got) == {(2001, 6), (2002, 6)}
    weights = [math.cos(math.radians(x)) for x in (2.5, 7.5, -87.5)]
    expected = sum(w * a for w, a in zip(weights, (1.0, 2.0, 0.0))) / sum(weights)
    for year, sign in ((2001, -1), (2002, 1)):
        row = got[year, 6]
        assert (row["sites"], row["boxes"]) == (3, 3) and row["anomaly"] == pytest.approx(sign * expected)


def test_fill_estimates_only_what_is_missing(spark, tmp_path):
    days = [date(2001, 1, 1) + timedelta(days=i) for i in range(700)]
    rows = [(d, float(i % 60), 0.0, 30.0 - (i % 60) / 3) for i, d in enumerate(days)]
    gaps = [(date(2001, 5, 5), 30.0, 0.0, None), (date(2001, 5, 6), 45.0, 0.0, 999.9), (None, 1.0, 1.0, 5.0)]
    filled = climate.fill_temperature(weather(spark, rows + gaps), str(tmp_path / "filled"))
    estimated = {r["Latitude"]: r["AirTemperature"] for r in filled.where("IsEstimate").collect()}
    assert estimated == {30.0: pytest.approx(20, abs=0.1), 45.0: pytest.approx(15, abs=0.1)}
    kept = filled.where("not IsEstimate").select("ObservationDate", "Latitude", "Longitude", "AirTemperature")
    assert sorted(map(tuple, kept.collect())) == sorted(rows)
    report = climate.fill_report(filled).first()
    assert report["train_rows"] + report["test_rows"] == 700 and report["filled_rows"] == 2 and report["rmse"] < 0.1


def test_fill_without_known_temperatures(spark, tmp_path):
    filled = climate.fill_temperature(weather(spark, [(date(2001, 5, 5), 1.0, 1.0, 999.9)]), str(tmp_path / "filled"))
    assert tuple(climate.fill_report(filled).first()) == (0, 0, 1, None, None)
    assert filled.first()["AirTemperature"] is None


def test_fill_is_much_better_than_the_mean(spark):
    report = climate.run_temperature_fill(spark, data_dir("sf0.1")).first()
    assert report["rmse"] <= 0.6 * report["plain_rmse"]


def test_load_baseline_counts_quiet_days(spark):
    calls = [("B01", "01/01/2018", 1), ("B01", "01/01/2018", 1), ("B01", "01/29/2018", 2), ("B01", "01/30/2018", 3), ("B02", "01/30/2018", 3), ("B03", "02/30/2018", 4)]
    got = {(r["Battalion"], r["day"].day): tuple(r)[2:] for r in fire.load_baseline(spark.createDataFrame(calls, "Battalion string, CallDate string, CallNumber bigint")).collect()}
    assert len(got) == 60
    assert got["B01", 1] == (1, None, None) and got["B01", 28] == (0, None, None)
    assert got["B01", 29] == (1, 1 / 28, 1 - 1 / 28) and got["B01", 30] == (1, 1 / 28, 1 - 1 / 28)
    assert got["B02", 30] == (1, 0.0, 1.0) and got["B02", 29] == (0, 0.0, 0.0)


def user_events(spark, rows):
    start = datetime(2024, 1, 1, 23, 0)
    rows = [(i, None if minutes is None else start + timedelta(minutes=minutes), user, kind) for i, (user, minutes, kind) in enumerate(rows)]
    return spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"), lambda m: start + timedelta(minutes=m)


def test_sessions_end_after_exactly_thirty_minutes(spark):
    df, at = user_events(spark, [(1, 0, "view"), (1, 29.99, "view"), (1, 59.99, "view"), (1, 89.98, None), (2, 5, "view"), (2, 5, "view"), (None, 5, "view"), (2, None, "view")])
    got = {tuple(r) for r in events.sessions(df.repartition(3)).collect()}
    assert got == {(1, at(0), at(29.99), 2), (1, at(59.99), at(89.98), 2), (2, at(5), at(5), 2)}


def test_funnel_needs_later_steps(spark):
    rows = [
        *[(1, 10, "signup"), (1, 10, "view"), (1, 5, "view"), (1, 12, "view"), (1, 12, "purchase"), (1, 300, "purchase")],
        *[(2, 50, "signup"), (2, 20, "signup"), (2, 400, "view"), (2, 399, "purchase"), (2, 401, "purchase")],
        *[(3, 1, "view"), (3, 2, "purchase")],
        *[(4, 1, "signup"), (4, 700, "purchase")],
    ]
    df, at = user_events(spark, rows)
    assert {tuple(r) for r in events.funnel(df).collect()} == {(1, at(10), at(12), at(300)), (2, at(20), at(400), at(401)), (4, at(1), None, None)}


def test_latest_click_before_each_error(spark):
    rows = [(1, 10, "click"), (1, 10, "click"), (1, 20, "click"), (1, 20, "error"), (1, 9000, "error"), (1, 5, "error"), (2, 30, "error"), (None, 30, "error"), (1, None, "error"), (None, 1, "click")]
    df, at = user_events(spark, rows)
    got = {r["event_id"]: (r["click_id"], r["click_at"]) for r in events.latest_before(df).collect()}
    assert got == {3: (1, at(10)), 4: (2, at(20)), 5: (None, None), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_parts_without_updates_keep_their_files(spark, tmp_path):
    root, schema = str(tmp_path / "table"), "key int, rank int, note string"
    merge = lambda rows: upsert_parts(spark, root, spark.createDataFrame(rows, schema), ["key"], ["rank"], F.floor(F.col("key") / 10))
    merge([(1, 1, "a"), (11, 1, "b"), (12, 5, "c")])
    before = current_parts(spark, root)
    got = merge([(11, 2, "B"), (12, 4, "older"), (25, 1, "d")])
    after = current_parts(spark, root)
    assert {tuple(r) for r in got.collect()} == {(1, 1, "a"), (11, 2, "B"), (12, 5, "c"), (25, 1, "d")}
    assert after[0] == before[0] and after[1] != before[1] and set(after) == {0, 1, 2}
    assert merge([]).count() == 4 and current_parts(spark, root) == after

    class Lost(Exception):
        pass

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("fieldbook.operators.merge.write_version", lambda *_: (_ for _ in ()).throw(Lost))
        with pytest.raises(Lost):
            merge([(1, 9, "never listed")])
    assert read_parts(spark, root, schema, [0]).collect()[0]["note"] == "a"


def test_months_are_merged_one_by_one(spark, tmp_path):
    root = str(tmp_path / "observations")
    line = lambda day, hour, note: f"010012345601234{day}{hour}4+00000+000000" + "FM-15+0010" + "0" * 60 + note
    lines = lambda *rows: spark.createDataFrame([(line(*r),) for r in rows], "value string")
    upsert_observations(spark, root, lines(("20010131", "0100", "a"), ("20010201", "0100", "a")), months=1)
    before = current_parts(spark, root)
    got = upsert_observations(spark, root, lines(("20010228", "0200", "b"), ("20010201", "0100", "b")), months=1)
    after = current_parts(spark, root)
    january, february = sorted(after)
    assert got.count() == 3 and after[january] == before[january] and after[february] != before[february]


def test_near_devices_at_the_date_line_and_the_poles(spark):
    places = {1: (10.0, 179.9), 2: (10.0, -179.9), 3: (89.9, 0.0), 4: (89.9, 180.0), 5: (10.0, 178.0), 6: (10.0, 179.9), 7: (91.0, 179.9), 8: (-89.9, 0.0)}
    rows = [(i, 5, *place) for i, place in places.items()] + [(5, 4, 10.0, 179.9)]
    got = {(r["device_a"], r["device_b"]): r["km"] for r in iot.near_devices(spark.createDataFrame(rows, "device_id bigint, timestamp bigint, latitude double, longitude double")).collect()}
    assert set(got) == {(1, 2), (1, 6), (2, 6), (3, 4)}
    assert got[1, 6] == 0 and got[3, 4] == pytest.approx(2 * 0.1 * math.pi / 180 * 6371)


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_part_pairs_with_a_very_large_order(spark, min_orders):
    held = {1: range(300), 2: [1, 2, 3], 3: [1, 2, 2, 299], 4: [2, 3, 500], 5: [500, 501]}
    lines = spark.createDataFrame([(o, p) for o, parts in held.items() for p in parts] + [(1, None)], "l_orderkey bigint, l_partkey bigint")
    expected = {}
    for parts in held.values():
        for a in set(parts):
            for b in set(parts):
                if a < b:
                    expected[a, b] = expected.get((a, b), 0) + 1
    got = {(r["part_a"], r["part_b"]): r["orders"] for r in orders.part_pairs(lines, min_orders).collect()}
    assert got == {pair: n for pair, n in expected.items() if n >= min_orders}


def test_part_pairs_are_counted_by_as_many_tasks_as_they_need(spark):
    lines = spark.range(4000).selectExpr("id div 20 as l_orderkey", "id % 20 + 20 * (id div 2000) as l_partkey")
    dealt, plain = (orders.part_pairs(lines, 2, n) for n in (1000, 10**9))
    assert {tuple(r) for r in dealt.collect()} == {tuple(r) for r in plain.collect()} == {(a + c, b + c, 100) for c in (0, 20) for b in range(20) for a in range(b)}


def test_revenue_levels_tell_unknown_from_subtotals(spark):
    rows = [(1, 1, "2001-05-05", 10.0), (2, None, "2001-05-05", None), (3, 9, None, 5.0), (4, 2, "2001-01-01", 1.0)]
    sold = spark.createDataFrame(rows, "o_orderkey int, o_custkey int, day string, o_totalprice double").withColumn("o_orderdate", F.to_date("day"))
    customers = spark.createDataFrame([(1, 7, "A"), (2, None, "A")], "c_custkey int, c_nationkey int, c_mktsegment string")
    nations = spark.createDataFrame([(7, "PERU")], "n_nationkey int, n_name string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in orders.revenue_levels(sold, customers, nations).collect()}
    assert got[None, None, None, True, True, True] == (4, 16.0)
    assert got[None, None, 2001, False, False, False] == (1, None) and got[None, None, 2001, True, True, False] == (3, 11.0)
    assert got["PERU", "A", 2001, False, False, False] == (1, 10.0) and got[None, "A", None, True, False, True] == (2, 11.0)


def test_bikes_moved_within_and_between_days(spark):
    rides = [(1, "1/2/2018 9:05", 10, 20), (2, "1/2/2018 10:00", 20, 30), (3, "1/2/2018 11:00", 10, 40), (3, "1/2/2018 11:00", 10, 40), (4, "1/5/2018 0:01", 50, 40), (5, "no time", 60, 70)]
    df = spark.createDataFrame([(i, 7, *r) for i, *r in rides], "trip_id bigint, bikeid int, starttime string, from_station_id int, to_station_id int")
    columns = {c: F.lit(None).cast("string") for c in ("stoptime", "usertype")}
    got = {tuple(r) for r in trips.bike_relocations(df.withColumns(columns)).collect()}
    assert got == {(30, 1, 0), (10, 0, 1), (40, 1, 0), (50, 0, 1)}


def test_trips_under_way_past_midnight(spark):
    rows = [
        (1, "3/1/2020 23:50", "3/4/2020 0:00"),
        (1, "3/1/2020 23:50", "3/4/2020 0:00"),
        (2, "3/3/2020 8:00", "3/3/2020 9:00"),
        (3, "3/3/2020 9:00", "3/3/2020 9:30"),
        (4, "3/3/2020 9:29", "3/3/2020 9:31"),
        (5, "3/5/2020 9:00", "3/5/2020 9:00"),
        (6, "3/6/2020 9:00", "no time"),
        (7, "3/8/2020 2:30", "3/8/2020 3:30"),
        (8, "3/8/2020 3:00", "3/8/2020 3:10"),
    ]
    df = spark.createDataFrame(rows, "trip_id int, starttime string, stoptime string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = {(r["day"].day, r["peak"], r["peak_time"]) for r in trips.daily_peak(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(1, 1, "23:50"), (2, 1, "00:00"), (3, 3, "09:29"), (8, 2, "03:00")}


def test_one_odd_month_does_not_change_a_trend(spark):
    """One degree warmer each year, but for one wrong reading and a gap; the second station has a single year."""
    rows = [("a", date(y, 3, 1), 99.0 if y == 2004 else float(y - 2000)) for y in range(2000, 2012) if y != 2007]
    rows += [("b", date(2001, 1, 1), 5.0), ("b", date(2001, 2, 1), 6.0), ("a", date(2003, 5, 1), 999.9), ("a", None, 1.0), ("a", date(2003, 5, 1), None)]
    df = spark.createDataFrame(rows, "WeatherStation string, ObservationDate date, AirTemperature double").withColumn("WBAN", F.lit("0"))
    (got,) = climate.station_trends(df).collect()
    assert (got["WeatherStation"], got["months"]) == ("a", 11) and got["trend"] == pytest.approx(10)
