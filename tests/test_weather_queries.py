"""Weather jobs against their expected-answer SQL, on the small and the odd tables."""

import pytest

from fieldbook.plans import weather as W
from fieldbook.plans import weather_sql as S
from tests.compare import check_against_sql, data_dir

CASES = [
    (W.run_ingest, S.TYPED_OBSERVATIONS),
    (W.run_low_visibility_days, S.LOW_VISIBILITY_DAYS),
    (W.run_low_visibility_days_sql, S.LOW_VISIBILITY_DAYS),
    (W.run_february_counts, S.FEBRUARY_COUNTS),
    (W.run_february_mean, S.FEBRUARY_MEAN),
    (W.run_february_stddev, S.FEBRUARY_STDDEV),
    (W.run_station_february_mean, S.STATION_FEBRUARY_MEAN),
    (W.run_february_median, S.FEBRUARY_MEDIAN),
    (W.run_yearly_max, S.YEARLY_MAX),
    (W.run_february_by_ranges, S.FEBRUARY_BY_RANGES),
    (W.run_wind_sectors, S.WIND_SECTORS),
    (W.run_null_sentinels, S.NULL_SENTINELS),
    (W.run_february_summary, S.FEBRUARY_SUMMARY),
    (W.run_quality_profile, S.QUALITY_PROFILE),
    (W.run_quarantine_malformed, S.QUARANTINE_MALFORMED),
    (W.run_station_daily_summary, S.STATION_DAILY_SUMMARY),
    (W.run_monthly_climatology, S.MONTHLY_CLIMATOLOGY),
    (W.run_temperature_anomaly, S.TEMPERATURE_ANOMALY),
    (W.run_station_coverage, S.STATION_COVERAGE),
    (W.run_hottest_station_days, S.HOTTEST_STATION_DAYS),
    (W.run_approx_distinct_stations, S.APPROX_DISTINCT_STATIONS),
    (W.run_observation_upsert, S.OBSERVATION_UPSERT),
    (W.run_partitioned_store, S.PARTITIONED_STORE),
    (W.run_dedupe_observations, S.DEDUPED_OBSERVATIONS),
    (W.run_monthly_summary, S.MONTHLY_SUMMARY),
    (W.run_station_catalog, S.STATION_CATALOG),
    (W.run_station_gaps, S.STATION_GAPS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    check_against_sql(job(spark, tables), sql, tables)


def test_low_visibility_order(spark, tiny):
    counts = [r[2] for r in W.run_low_visibility_days(spark, tiny).collect()]
    assert counts == sorted(counts, reverse=True)


def test_yearly_max_order(spark, odd):
    temps = [r[2] for r in W.run_yearly_max(spark, odd).collect()]
    assert temps == sorted(temps)


def test_february_answers_saved(spark, tiny):
    summary = {r["dataset"]: r["row_count"] for r in W.run_february_answers(spark, tiny).collect()}
    typed = W.observations(spark, tiny)
    for name, answer in W.february_answers(typed).items():
        assert summary[name] == answer.count()


def _rank_range(values, v):
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return min(ranks), max(ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_rank_bound(spark, scale):
    tables = data_dir(scale)
    got = W.run_approx_median(spark, tables).collect()
    assert len(got) == 1
    values = sorted(r[0] for r in W.observations(spark, tables).select("AirTemperature").collect() if r[0] is not None)
    n = len(values)
    target = -(-n // 2)
    lo, hi = _rank_range(values, got[0]["median_air_temp"])
    assert lo - 0.25 * n <= target <= hi + 0.25 * n


def test_approx_median_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], W.WEATHER_TYPED)
    assert W.approx_median(empty).collect()[0][0] is None


def test_preview_rows_are_table_rows(spark, odd):
    from collections import Counter

    typed = Counter(tuple(r) for r in W.observations(spark, odd).collect())
    preview = Counter(tuple(r) for r in W.run_preview_rows(spark, odd).collect())
    assert sum(preview.values()) == min(20, sum(typed.values()))
    assert all(typed[row] >= k for row, k in preview.items())
    assert W.preview(W.observations(spark, odd), 3).count() == 3


def test_observation_upsert_batches_any_order(spark, odd, tmp_path):
    lines = W.lines_table(spark, odd)
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=13)
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    for part in parts:
        W.upsert_observations(spark, first, part)
    for part in [parts[2], parts[0], parts[2], parts[1]]:
        got = W.upsert_observations(spark, second, part)
    check_against_sql(W.upsert_observations(spark, first, parts[0]), S.OBSERVATION_UPSERT, odd)
    check_against_sql(got, S.OBSERVATION_UPSERT, odd)


def test_ingest_text_files_of_several_folders(spark, odd, tmp_path):
    lines = W.lines_table(spark, odd)
    early, late = lines.randomSplit([1.0, 1.0], seed=19)
    early.write.text(str(tmp_path / "1930s"))
    late.write.option("compression", "gzip").text(str(tmp_path / "1990s"))
    typed = W.ingest(spark, [str(tmp_path / "1930s"), str(tmp_path / "1990s")])
    check_against_sql(typed, S.TYPED_OBSERVATIONS, odd)
