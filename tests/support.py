"""Helpers for the tests: DuckDB views over the raw tables and an
order-insensitive comparison of a Spark result with a SQL result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
from pyspark.sql import functions as F

from clickweave.sources.tables import read_table, table_path

TABLES = ["click_log", "click_lines", "app_payments", "provider_payments",
          "action_log", "action_rules", "word_lines"]


def data_dir(name: str) -> str:
    """A folder of test tables below ``$TEST_DATA_DIR`` (``sf0.01``, ``odd``...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_canon(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql).fetchall()
    return sorted((tuple(_canon(x) for x in r) for r in res), key=_key)


def sql_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def assert_same(df, con, sql: str) -> None:
    """The Spark frame and the SQL give the same columns and the same
    multiset of rows."""
    assert df.columns == sql_columns(con, sql), (df.columns, sql_columns(con, sql))
    got, want = spark_rows(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:3]
        raise AssertionError(f"rows differ, first: {bad}")


def land_in_order(spark, base, name, order, source, parts, of) -> None:
    """Append some of ``of`` equal ranges of ``order`` to the feed ``name`` in
    ``source``, each as a file of its own, one after the other."""
    rows = read_table(spark, base, name)
    low, high = rows.agg(F.min(order), F.max(order)).first()
    step = (high - low) // of + 1
    for i in parts:
        start = low + i * step
        rows.where((F.col(order) >= start) & (F.col(order) < start + step)).coalesce(1) \
            .write.mode("append").parquet(table_path(source, name))
        time.sleep(0.05)


def run_in_two(spark, base, job, feeds, parts=4, last=None, **options):
    """The result of a stream job that stops after half of the files of ``feeds``
    (name and order column) and is started again for the others, then with the
    options ``last`` too."""
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out, checkpoint = (os.path.join(work, x) for x in ("source", "out", "checkpoint"))
    for half, more in ((range(parts // 2), {}), (range(parts // 2, parts), last or {})):
        for name, order in feeds:
            land_in_order(spark, base, name, order, source, half, parts)
        result = job(spark, source, out, checkpoint, files_per_trigger=1, **options, **more)
    return result
