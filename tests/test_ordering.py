"""Queries whose answer is ordered return their rows in that order."""

import pytest

from fieldbook.plans import fire, flights, iot
from fieldbook.plans import weather as W
from tests.compare import data_dir


def desc_key(v):
    return (v is None, -v if v is not None else 0)


def check_sorted(rows, key):
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


ORDERED = [
    (W.run_february_counts, lambda r: -r["Year"]),
    (W.run_february_mean, lambda r: -r["Year"]),
    (W.run_february_stddev, lambda r: -r["Year"]),
    (W.run_low_visibility_days_sql, lambda r: -r["CountWeatherStation"]),
    (fire.run_calls_by_month, lambda r: -r["count"]),
    (fire.run_calls_by_neighborhood, lambda r: -r["count"]),
    (fire.run_worst_delays, lambda r: desc_key(r["Delay"])),
    (iot.run_co2_by_country, lambda r: -r["av_co2_level"]),
    (iot.run_country_averages, lambda r: (-r["av_temperature"], r["cn"] is not None, r["cn"] or "")),
    (flights.run_delay_labels, lambda r: (r["origin"], desc_key(r["delay"]))),
    (flights.run_route_delays, lambda r: -r["delay"]),
    (flights.run_period_top_delays, lambda r: desc_key(r["delay"])),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,key", ORDERED, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j, _ in ORDERED])
def test_rows_come_in_order(spark, scale, job, key):
    check_sorted(job(spark, data_dir(scale)).collect(), key)


def test_long_distance_order(spark, tiny):
    df = flights.long_distance(flights.flights_table(spark, tiny))
    rows = df.collect()
    assert rows and all(r["distance"] > 1000 for r in rows)
    check_sorted(rows, lambda r: -r["distance"])


def test_route_delays_limit_and_ties(spark):
    # made-up departures on one route with equal delays
    rows = [(f"0301{h:02d}00", 200, 1846, "SFO", "ORD") for h in range(12)] + [("03020000", 121, 1846, "SFO", "ORD")]
    df = spark.createDataFrame(rows, "date string, delay int, distance int, origin string, destination string")
    got = flights.route_delays(df).collect()
    assert len(got) == 10 and [r["date"] for r in got] == [f"0301{h:02d}00" for h in range(10)]
