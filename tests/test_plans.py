"""Physical plans: pushed filters, pruned columns, no needless shuffles, no Python in the hot path."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import candy, fire, flights, iot, trips
from fieldbook.plans import weather as W


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def typed(spark, tiny, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("typed") / "t")
    return W.write_typed(W.observations(spark, tiny), path)


def test_ingest_is_one_projection(spark, tiny):
    text = plan(W.observations(spark, tiny))
    assert "Exchange" not in text and "codegen id" in text


def test_low_visibility_prunes_and_pushes(typed):
    text = plan(W.low_visibility_days(typed))
    assert "ReadSchema: struct<WeatherStation:string,ObservationDate:date,VisibilityDistance:int>" in text
    assert "LessThan(VisibilityDistance,200)" in text


def test_date_ranges_reach_the_scan(typed):
    text = plan(W.month_rows(typed, [1995, 1996]))
    assert "GreaterThanOrEqual(ObservationDate,1995-02-01)" in text
    assert "LessThan(ObservationDate,1996-03-01)" in text


def test_per_year_top_k_limits_before_the_shuffle(typed):
    text = plan(W.hottest_station_days(typed))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_partitioned_store_prunes_months(spark, tiny, tmp_path):
    path = str(tmp_path / "store")
    W.write_partitioned(W.observations(spark, tiny), path)
    one = W.read_partitioned(spark, path, year=1995, month=2)
    assert "PartitionFilters: [isnotnull(ObsYear" in plan(one)
    files = [r[0] for r in one.select(F.input_file_name()).distinct().collect()]
    assert files and all("ObsYear=1995/ObsMonth=2/" in f for f in files)
    assert W.read_partitioned(spark, path).count() == W.observations(spark, tiny).count()
    unclustered = str(tmp_path / "plain")
    W.write_partitioned(W.observations(spark, tiny), unclustered, cluster=False)
    assert W.read_partitioned(spark, unclustered, month=2).count() == W.read_partitioned(spark, path, month=2).count()


def test_origin_filter_pushed(spark, tiny, tmp_path):
    source = str(tmp_path / "src")
    flights.flights_table(spark, tiny).write.parquet(source)
    text = plan(spark.read.parquet(source).where("origin = 'ORD'"))
    assert "EqualTo(origin,ORD)" in text


def test_route_delays_is_a_top_k(spark, tiny):
    assert "TakeOrderedAndProject" in plan(flights.run_route_delays(spark, tiny))


JOBS = [
    W.run_low_visibility_days, W.run_february_summary, W.run_temperature_anomaly, W.run_quality_profile,
    W.run_dedupe_observations, W.run_approx_distinct_stations, fire.run_delay_percentiles, fire.run_busiest_week,
    flights.run_month_day, flights.run_delay_labels, iot.run_co2_quantiles, candy.run_color_share,
    trips.run_station_usage, trips.run_daily_counts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, tiny, job):
    text = plan(job(spark, tiny))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
