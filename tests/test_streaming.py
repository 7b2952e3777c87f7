"""Streaming jobs on files landed by the test: restarts neither lose nor repeat input."""

import os

from pyspark.sql import types as T

from fieldbook.plans import weather_sql as S
from fieldbook.streaming import fire as fire_stream
from fieldbook.streaming import iot as iot_stream
from fieldbook.streaming import weather as weather_stream
from fieldbook.streaming.results import read_result, sum_merge, versioned_sink
from tests.compare import check_against_sql


def land_lines(spark, tiny, landing, parts):
    lines = spark.read.parquet(os.path.join(tiny, "weather_lines.parquet")).select("value")
    pieces = lines.randomSplit([1.0] * parts, seed=3)
    return pieces


def test_ingest_resumes_without_loss_or_repeats(spark, tiny, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    pieces = land_lines(spark, tiny, landing, 3)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").text(landing)
        weather_stream.ingest_available(spark, landing, table, ckpt, max_files_per_trigger=1)
    again = weather_stream.ingest_available(spark, landing, table, ckpt)
    check_against_sql(again, S.TYPED_OBSERVATIONS, tiny)


def test_low_visibility_stream_equals_batch(spark, tiny, tmp_path):
    landing, result, ckpt = str(tmp_path / "in"), str(tmp_path / "res"), str(tmp_path / "ckpt")
    for piece in land_lines(spark, tiny, landing, 2):
        piece.coalesce(1).write.mode("append").text(landing)
        got = weather_stream.low_visibility_available(spark, landing, result, ckpt)
    check_against_sql(got, S.LOW_VISIBILITY_DAYS, tiny)


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    root = str(tmp_path / "res")
    sink = versioned_sink(root, schema, sum_merge(["k"], ["n"]))
    batch = spark.createDataFrame([("a", 1), (None, 2), ("a", 3)], schema)
    sink(batch, 0)
    sink(batch, 1)
    sink(batch, 1)
    got = {r["k"]: r["n"] for r in read_result(spark, root, schema).collect()}
    assert got == {"a": 8, None: 4}


def test_fire_weekly_stream(spark, tiny, tmp_path):
    from fieldbook.plans import fire_sql

    landing = str(tmp_path / "in")
    calls = spark.read.parquet(os.path.join(tiny, "fire_calls.parquet"))
    for piece in calls.randomSplit([1.0, 1.0], seed=5):
        piece.coalesce(1).write.mode("append").parquet(landing)
        got = fire_stream.weekly_available(spark, landing, str(tmp_path / "res"), str(tmp_path / "ckpt"))
    check_against_sql(got, fire_sql.WEEKLY_COUNTS, tiny)


def test_iot_streams_count_late_readings(spark, odd, tmp_path):
    from fieldbook.plans import iot_sql

    landing = str(tmp_path / "in")
    readings = spark.read.parquet(os.path.join(odd, "iot_readings.parquet"))
    for piece in readings.randomSplit([1.0, 1.0, 1.0], seed=11):
        piece.coalesce(1).write.mode("append").parquet(landing)
        hourly = iot_stream.hourly_available(spark, landing, str(tmp_path / "h"), str(tmp_path / "hc"))
        alerts = iot_stream.alerts_available(spark, landing, str(tmp_path / "a"), str(tmp_path / "ac"))
    check_against_sql(hourly, iot_sql.COUNTRY_HOURLY, odd)
    check_against_sql(alerts, iot_sql.FIRST_LOW_BATTERY, odd)


def test_uncommitted_version_is_never_read(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    root = str(tmp_path / "res")
    sink = versioned_sink(root, schema, sum_merge(["k"], ["n"]))
    sink(spark.createDataFrame([("a", 1)], schema), 0)
    # a later batch that died before its write committed
    (tmp_path / "res" / "version=000000001" / "_temporary").mkdir(parents=True)
    assert [tuple(r) for r in read_result(spark, root, schema).collect()] == [("a", 1)]
    sink(spark.createDataFrame([("a", 2)], schema), 1)
    assert [tuple(r) for r in read_result(spark, root, schema).collect()] == [("a", 3)]


def test_sink_keeps_few_versions(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    root = tmp_path / "res"
    sink = versioned_sink(str(root), schema, sum_merge(["k"], ["n"]))
    for batch_id in range(5):
        sink(spark.createDataFrame([("a", 1)], schema), batch_id)
    assert sorted(p.name for p in root.iterdir()) == ["version=000000003", "version=000000004"]
    assert [tuple(r) for r in read_result(spark, str(root), schema).collect()] == [("a", 5)]


def test_device_state_stream_equals_batch_upsert(spark, odd, tmp_path):
    from fieldbook.plans import iot_sql

    landing = str(tmp_path / "in")
    readings = spark.read.parquet(os.path.join(odd, "iot_readings.parquet"))
    pieces = readings.randomSplit([1.0, 1.0, 1.0], seed=17)
    for piece in [pieces[2], pieces[0], pieces[2], pieces[1]]:
        piece.coalesce(1).write.mode("append").parquet(landing)
        state = iot_stream.device_state_available(spark, landing, str(tmp_path / "s"), str(tmp_path / "c"))
    check_against_sql(state, iot_sql.DEVICE_LATEST, odd)


def test_observation_upsert_stream(spark, odd, tmp_path):
    landing = str(tmp_path / "in")
    lines = spark.read.parquet(os.path.join(odd, "weather_lines.parquet")).select("value")
    pieces = lines.randomSplit([1.0, 1.0], seed=23)
    for piece in [pieces[1], pieces[0], pieces[1]]:
        piece.coalesce(1).write.mode("append").text(landing)
        got = weather_stream.observation_upsert_available(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"))
    check_against_sql(got, S.OBSERVATION_UPSERT, odd)


def test_continuous_run_then_catch_up(spark, tiny, tmp_path):
    from fieldbook.streaming.results import start

    landing, result, ckpt = str(tmp_path / "in"), str(tmp_path / "res"), str(tmp_path / "ckpt")
    pieces = land_lines(spark, tiny, landing, 2)
    pieces[0].coalesce(1).write.mode("append").text(landing)
    query = start(weather_stream.low_visibility_writer(spark, landing, result, ckpt), "1 second")
    query.processAllAvailable()
    query.stop()
    pieces[1].coalesce(1).write.mode("append").text(landing)
    got = weather_stream.low_visibility_available(spark, landing, result, ckpt)
    check_against_sql(got, S.LOW_VISIBILITY_DAYS, tiny)
