"""Sources and sinks: round trips keep every row, NULL, space and leading zero."""

import os

import pytest

from fieldbook.operators import sinks
from fieldbook.operators.catalog import list_columns, save_table
from fieldbook.operators.merge import latest_per_key
from fieldbook.operators.sinks import write
from fieldbook.plans import weather as W
from fieldbook.plans import weather_sql as S
from fieldbook.schemas import WEATHER_TYPED
from fieldbook.sources import jdbc, object_store
from fieldbook.sources.files import count_data_files, read_csv, read_lines
from tests.compare import check_against_sql, spark_rows


def test_csv_roundtrip_keeps_text(spark, tmp_path):
    # made-up rows with edge-case text
    rows = [(" 007", 'say "hi", twice', None), ("", "  trailing  ", 3), (None, "a,b", -1)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    for header in (True, False):
        path = str(tmp_path / f"h{header}")
        write(df, path, "csv", header=header)
        back = read_csv(spark, path, df.schema, header=header)
        assert sorted(spark_rows(back), key=str) == sorted(rows, key=str)


def test_read_lines_drops_blank_lines(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("a,b\n\n   \nc\n")
    assert [r[0] for r in read_lines(spark, str(path)).collect()] == ["a,b", "c"]


def test_weather_export_and_convert(spark, tiny, tmp_path):
    typed = W.observations(spark, tiny)
    n = typed.count()
    summary = {r["target"]: r for r in W.export_typed(typed, str(tmp_path / "out")).collect()}
    assert {t: r["row_count"] for t, r in summary.items()} == dict.fromkeys(
        ["csv", "csv_lz4", "json", "parquet", "csv_single"], n
    )
    assert summary["csv_single"]["part_files"] == 1
    assert summary["csv_lz4"]["compression"] == "lz4"
    assert any(f.endswith(".lz4") for f in os.listdir(tmp_path / "out" / "csv_lz4"))
    with pytest.raises(Exception):
        write(typed, str(tmp_path / "out" / "csv_single"), "csv", mode="errorifexists", single_file=True)
    for target in ("csv", "csv_single", "csv_lz4"):
        back = read_csv(spark, str(tmp_path / "out" / target), WEATHER_TYPED, header=True)
        check_against_sql(back, S.TYPED_OBSERVATIONS, tiny)
    converted = W.convert(spark, str(tmp_path / "out" / "csv"), str(tmp_path / "conv"))
    check_against_sql(converted["parquet"], S.TYPED_OBSERVATIONS, tiny)
    check_against_sql(converted["json"], S.TYPED_OBSERVATIONS, tiny)


def test_a_single_file_is_written_from_the_stored_copy_without_a_shuffle(spark, tmp_path, monkeypatch):
    plans = {}

    def recorded(df, path, *args, single_file=False, **kw):
        plans[os.path.basename(path)] = single_file or "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *args, single_file=single_file, **kw)

    monkeypatch.setattr(sinks, "write", recorded)
    targets = [sinks.Target("one", "csv", single_file=True), sinks.Target("copy", "parquet")]
    got = {r["target"]: (r["part_files"], r["row_count"]) for r in sinks.export(spark.range(0, 100, 1, 4), str(tmp_path), targets).collect()}
    assert got == {"one": (1, 100), "copy": (4, 100)} and not plans["one"]


def test_count_data_files_skips_metadata(spark, tmp_path):
    df = spark.range(10).repartition(3)
    write(df, str(tmp_path / "p"), "parquet")
    assert count_data_files(spark, str(tmp_path / "p")) == 3


def test_catalog_table_columns(spark, tmp_path):
    df = spark.createDataFrame([("x", 1)], "date string, delay int")
    save_table(df, "catalog_columns_test", str(tmp_path / "t"))
    got = [tuple(r) for r in list_columns(spark, "catalog_columns_test").collect()]
    assert got == [("date", "string", 1), ("delay", "int", 2)]


def test_latest_per_key_null_keys_and_ties(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 3, "b"), (1, None, "c"), (1, 2, "d"), (1, 2, "e")], "k int, o int, v string"
    )
    got = sorted(spark_rows(latest_per_key(df, ["k"], ["o", "v"])), key=str)
    assert got == sorted([(None, 3, "b"), (1, 2, "e")], key=str)


def test_jdbc_settings_come_from_configuration(spark, monkeypatch):
    monkeypatch.delenv("FIELDBOOK_JDBC_URL", raising=False)
    with pytest.raises(RuntimeError):
        jdbc.connection_from_conf(spark)
    # made-up connection settings
    monkeypatch.setenv("FIELDBOOK_JDBC_URL", "jdbc:mysql://db.example:3306/x")
    monkeypatch.setenv("FIELDBOOK_JDBC_USER", "reader")
    monkeypatch.setenv("FIELDBOOK_JDBC_PASSWORD", "not-a-secret")
    conn = jdbc.connection_from_conf(spark)
    assert conn.options() == {"url": "jdbc:mysql://db.example:3306/x", "user": "reader", "password": "not-a-secret"}


def test_object_store_settings():
    conf = object_store.object_store_conf("https://store.example:9000")
    assert conf["fs.s3a.endpoint"] == "https://store.example:9000"
    assert conf["fs.s3a.path.style.access"] == "true"
    assert conf["fs.s3a.connection.ssl.enabled"] == "true"
    assert not any("secret" in k or "access.key" in k for k in conf)
    assert object_store.object_store_conf("e", path_style=False, ssl=False)["fs.s3a.connection.ssl.enabled"] == "false"


def test_object_store_roundtrip_on_local_uri(spark, tiny, tmp_path):
    back = object_store.parquet_roundtrip(W.observations(spark, tiny), "file://" + str(tmp_path / "bucket" / "typed"))
    check_against_sql(back, S.TYPED_OBSERVATIONS, tiny)


def test_large_input_conf_sizes_partitions():
    from fieldbook.session import large_input_conf

    conf = large_input_conf(shuffle_bytes=100 * 2**40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 819200
    assert large_input_conf(shuffle_bytes=10, cores=8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_runs_a_job(spark, tiny, tmp_path):
    from fieldbook.__main__ import job_function, main

    out = str(tmp_path / "answer")
    main(["weather", "low_visibility_days", "--tables", tiny, "--output", out])
    got = spark.read.parquet(out)
    check_against_sql(got, S.LOW_VISIBILITY_DAYS, tiny)
    with pytest.raises(SystemExit):
        job_function("weather", "no_such_job")


def test_csv_multi_line_fields(spark, tmp_path):
    # made-up address holding a line break
    rows = [("1", "12 Main St\nUnit 4"), ("2", "plain")]
    df = spark.createDataFrame(rows, "id string, address string")
    write(df, str(tmp_path / "m"), "csv")
    back = read_csv(spark, str(tmp_path / "m"), df.schema, multi_line=True)
    assert sorted(spark_rows(back)) == sorted(rows)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_command_line_formats(spark, tiny, tmp_path, fmt):
    from fieldbook.__main__ import main
    from fieldbook.plans import candy_sql
    from fieldbook.sources.files import read_json

    out = str(tmp_path / fmt)
    main(["candy", "color_share", "--tables", tiny, "--output", out, "--format", fmt])
    schema = "color string, total bigint, share double"
    back = read_csv(spark, out, schema) if fmt == "csv" else read_json(spark, out, schema)
    check_against_sql(back, candy_sql.COLOR_SHARE, tiny)
