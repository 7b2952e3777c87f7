"""Helpers comparing Spark results with DuckDB expected-answer SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "weather_lines",
    "flight_delays",
    "candy_counts",
    "bike_trips",
    "fire_calls",
    "iot_readings",
    "employees",
    "events",
    "lineitem",
    "orders",
    "customer",
    "nation",
]


def data_dir(scale: str = "sf0.001") -> str:
    """Folder of the input tables at ``scale`` (or ``odd``), below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table registered as a view; return (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Assert two row multisets are equal, floats compared with a tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list[tuple]:
    """Collect a Spark DataFrame as plain tuples."""
    return [tuple(r) for r in df.collect()]


def check_against_sql(df, sql: str, tables_dir: str, **tol) -> None:
    """Assert ``df`` has the columns and the row multiset of expected-answer ``sql``."""
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(spark_rows(df), expected, **tol)
