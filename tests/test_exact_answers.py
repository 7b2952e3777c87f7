"""Small inputs, made up for these tests, with answers worked out by hand."""

import random
from datetime import date

import pytest

from fieldbook.functions.text import lenient_int
from fieldbook.operators.merge import latest_per_key
from fieldbook.plans import candy, flights, trips, weather
from fieldbook.streaming import weather as weather_stream
from fieldbook.streaming.results import STATE_STORE_CONF


@pytest.mark.parametrize("n", [1, 2, 5100, 9999])
@pytest.mark.parametrize("partitions", [1, 7])
def test_february_median_has_the_middle_rank(spark, n, partitions):
    values = [(i / 10,) for i in range(n)]
    random.Random(n).shuffle(values)
    df = spark.createDataFrame(values, "AirTemperature double").selectExpr("date'2001-02-03' AS ObservationDate", "AirTemperature")
    assert [tuple(r) for r in weather.month_median(df.repartition(partitions)).collect()] == [(2001, (-(-n // 2) - 1) / 10)]


def test_february_answers_are_stored_row_by_row(spark, tiny, tmp_path):
    typed = weather.observations(spark, tiny).cache()
    weather.save_answers(typed, str(tmp_path))
    for name, answer in weather.february_answers(typed).items():
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        rounded = [[tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()] for df in (stored, answer)]
        assert sorted(rounded[0], key=str) == sorted(rounded[1], key=str)
    typed.unpersist()


def test_month_of_unparsed_lines_does_not_repeat_the_parse(spark, tiny):
    plans = []
    for years in ([2001], range(1930, 2024)):
        rows = weather.month_rows(weather.observations(spark, tiny), years, stored=False)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString().count("substring(value"))
    assert plans[0] == plans[1]


def test_wind_sectors_at_their_borders(spark):
    directions = [0, 44, 45, 360, 315, 359, 999, None, -1, 361]
    df = spark.createDataFrame([("A", "1", d) for d in directions] + [("B", "1", 999)], "WeatherStation string, WBAN string, WindDirection int")
    got = {r["sector_start"]: (r["readings"], r["share"]) for r in weather.wind_sectors(df).collect()}
    assert got == {s: (n, n / 6) for s, n in zip(range(0, 360, 45), [3, 1, 0, 0, 0, 0, 0, 2])}


def test_candy_group_count_is_reported(spark, capsys):
    df = spark.createDataFrame([("CA", "Red", 0), ("CA", "Blue ", 0), (None, "Red", 0)], "State string, Color string, Count int")
    assert candy.totals_with_group_count(df)[1] == 3
    assert "3 (State, Color) groups" in capsys.readouterr().out
    assert {tuple(r) for r in candy.color_share(df).collect()} == {("red", 0, None), ("blue", 0, None)}


def test_integer_with_a_line_break_is_not_an_integer(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-7",)], "t string")
    assert [r[0] for r in df.select(lenient_int(df["t"])).collect()] == [12, None, -7]


def test_latest_row_per_key_keeps_all_columns_once(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "z", None), (None, "c", 1)], "k int, v string, t int")
    merged = latest_per_key(df, ["k"], ["t", "v"])
    assert {tuple(r) for r in merged.collect()} == {(1, "b", 5), (None, "c", 1)}
    assert merged.columns == df.columns


def test_stream_state_in_rocksdb(spark, tiny, tmp_path):
    lines = spark.read.parquet(f"{tiny}/weather_lines.parquet").select("value")
    (name, provider), = STATE_STORE_CONF.items()
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        for part in range(2):
            lines.coalesce(1).write.mode("append").text(str(tmp_path / "in"))
            got = weather_stream.low_visibility_available(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    finally:
        spark.conf.set(name, before)
    once = weather.run_low_visibility_days(spark, tiny)
    assert sorted(map(tuple, got.select(*once.columns).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


@pytest.fixture(scope="module")
def readings(spark):
    """Two stations; 999.9 is a missing temperature."""
    rows = [
        ("A", "1", date(2001, 2, 1), 10.0),
        ("A", "1", date(2001, 2, 1), 20.0),
        ("A", "1", date(2001, 2, 2), 999.9),
        ("A", "1", date(2001, 3, 1), None),
        ("A", "1", date(2002, 2, 1), 30.0),
        ("A", "2", date(2001, 2, 3), 20.0),
        ("A", "2", date(2001, 2, 2), 20.0),
        ("A", "2", None, 50.0),
    ]
    return spark.createDataFrame(rows, "WeatherStation string, WBAN string, ObservationDate date, AirTemperature double")


def test_anomaly_compares_with_all_readings_of_the_month(readings):
    got = {tuple(r) for r in weather.temperature_anomaly(readings).collect()}
    # Station A 1 has three valid February readings with mean 20; its March has none.
    assert got == {("A", "1", 2001, 2, 15.0, 20.0, -5.0), ("A", "1", 2002, 2, 30.0, 20.0, 10.0), ("A", "2", 2001, 2, 20.0, 20.0, 0.0)}


def test_coverage_counts_days_and_valid_temperatures(readings):
    got = {tuple(r) for r in weather.station_coverage(readings).collect()}
    assert got == {("A", "1", 2001, 4, 3, 0.5), ("A", "1", 2002, 1, 1, 1.0), ("A", "2", 2001, 2, 2, 1.0)}


def test_hottest_days_break_ties_by_station_then_date(readings):
    got = [tuple(r) for r in weather.hottest_station_days(readings, 2).orderBy("Year", "rank").collect()]
    assert got == [
        (2001, 1, "A", "1", date(2001, 2, 1), 20.0),
        (2001, 2, "A", "2", date(2001, 2, 2), 20.0),
        (2002, 1, "A", "1", date(2002, 2, 1), 30.0),
    ]


def test_reachable_airports_with_a_cycle_and_a_dead_end(spark):
    # A, B and C form a cycle; D is a dead end with two equally short ways from A.
    routes = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "E"), ("B", "D"), ("E", "D"), ("A", "B"), ("D", "D")]
    got = {tuple(r) for r in flights.reachable_airports(spark.createDataFrame(routes, "origin string, destination string")).collect()}
    one = {("A", "B"), ("B", "C"), ("C", "A"), ("A", "E"), ("B", "D"), ("E", "D")}
    two = {("A", "C"), ("A", "D"), ("B", "A"), ("C", "B"), ("C", "E")}
    three = {("B", "E"), ("C", "D")}
    assert got == {(*pair, hops) for hops, pairs in enumerate([one, two, three], 1) for pair in pairs}


def test_station_usage_counts_a_repeated_trip_once(spark):
    rides = [(1, 10, 20), (1, 10, 20), (2, 10, 10), (3, 20, 30)]
    got = {tuple(r) for r in trips.station_usage(spark.createDataFrame(rides, "trip_id long, from_station_id int, to_station_id int")).collect()}
    assert got == {(10, 2, 1), (20, 1, 1), (30, 0, 1)}


def test_delay_model_splits_by_day_and_counts_known_delays(spark):
    train = [(f"01{day:02}0800", 90 if day % 2 else 5) for day in range(1, 25)]
    # 60 minutes are not late yet; a NULL delay and a short date take no part.
    test = [("01250800", 61), ("01260800", 60), ("01270800", 0), ("01310800", -3), ("01280800", None), ("012508", 90)]
    df = spark.createDataFrame([(d, m, 500, "ORD" if m and m > 60 else "SFO", "JFK") for d, m in train + test], "date string, delay int, distance int, origin string, destination string")
    assert tuple(flights.delay_model(df).first()) == (24, 4, 0.25, 1.0)
