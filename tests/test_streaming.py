"""The stream forms of the click jobs give the rows of their batch forms.

Each test copies one table of the small copy with nulls, repeated rows and
repeated keys into a source folder as a few files landing one after the
other in seq order, runs the stream over them and compares the stored
result with the reference SQL of the batch job."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from clickweave.plans import feeds, payments, running, windowed
from clickweave.sources.tables import read_table, table_path
from clickweave.streaming import jobs
from support import assert_same, data_dir, duck

PARTS = 3


@pytest.fixture(scope="module")
def odd():
    base = data_dir("odd")
    return base, duck(base)


def _scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def _land(spark, base, name, order, folder, parts=range(PARTS)):
    """Write ``name`` into ``folder/name.parquet`` as ``PARTS`` files cut by
    ``order`` ranges, one write after the other so they land in order."""
    df = read_table(spark, base, name)
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // PARTS + 1
    for i in parts:
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(table_path(folder, name))
        time.sleep(0.05)
    return folder


def _disorder(con, table="click_log"):
    """Greatest lag of a row's time behind the newest time before it in
    seq order: a watermark delay at least this large drops nothing."""
    return con.execute(f"""
        SELECT coalesce(max(m - ts_ms), 0) FROM (
          SELECT ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING) AS m
          FROM {table} WHERE ts_ms IS NOT NULL)""").fetchone()[0]


def test_url_view_count_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src = _land(spark, base, "click_log", "seq", os.path.join(work, "src"))
    got = jobs.url_view_count_stream(spark, src, os.path.join(work, "out"),
                                     os.path.join(work, "ckpt"), files_per_trigger=1)
    assert_same(got, con, windowed.URL_VIEW_COUNT_SQL)


def test_closed_windows_are_those_behind_the_watermark(spark, odd):
    base, con = odd
    work = _scratch()
    delay = _disorder(con) + 1
    src = _land(spark, base, "click_log", "seq", os.path.join(work, "src"))
    got = jobs.closed_window_counts_stream(spark, src, os.path.join(work, "out"),
                                           os.path.join(work, "ckpt"),
                                           delay_ms=delay, files_per_trigger=1)
    watermark = con.execute("SELECT max(ts_ms) FROM click_log").fetchone()[0] - delay
    closed = f"SELECT * FROM ({windowed.URL_VIEW_COUNT_SQL}) WHERE window_end_ms <= {watermark}"
    assert_same(got, con, closed)


def test_word_count_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src = _land(spark, base, "word_lines", "line_id", os.path.join(work, "src"))
    got = jobs.word_count_stream(spark, src, os.path.join(work, "out"),
                                 os.path.join(work, "ckpt"), files_per_trigger=1)
    assert_same(got, con, running.BATCH_WORD_COUNT_SQL)


def test_running_count_state_carries_across_batches(spark, odd):
    base, con = odd
    work = _scratch()
    src = _land(spark, base, "click_log", "seq", os.path.join(work, "src"))
    got = jobs.running_count_stream(spark, src, os.path.join(work, "out"),
                                    os.path.join(work, "ckpt"), files_per_trigger=1)
    assert_same(got, con, running.RUNNING_COUNT_SQL)


def test_archive_restart_neither_loses_nor_repeats(spark, odd):
    base, con = odd
    work = _scratch()
    src, out, ckpt = (os.path.join(work, p) for p in ("src", "out", "ckpt"))
    _land(spark, base, "click_log", "seq", src, parts=range(2))
    first = jobs.click_archive_stream(spark, src, out, ckpt, files_per_trigger=1).count()
    assert first > 0
    _land(spark, base, "click_log", "seq", src, parts=range(2, PARTS))
    got = jobs.click_archive_stream(spark, src, out, ckpt, files_per_trigger=1)
    assert_same(got, con, "SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log")


def _land_clicks_and_orders(spark, base, con, work):
    src = os.path.join(work, "src")
    _land(spark, base, "click_log", "seq", src)
    _land(spark, base, "app_payments", "seq", src)
    return src, max(_disorder(con), _disorder(con, "app_payments")) + 1


def test_interval_join_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src, delay = _land_clicks_and_orders(spark, base, con, work)
    got = jobs.interval_join_stream(spark, src, os.path.join(work, "out"),
                                    os.path.join(work, "ckpt"), delay_ms=delay,
                                    files_per_trigger=1)
    assert_same(got, con, payments.INTERVAL_JOIN_SQL)


def test_window_join_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src, delay = _land_clicks_and_orders(spark, base, con, work)
    got = jobs.window_join_stream(spark, src, os.path.join(work, "out"),
                                  os.path.join(work, "ckpt"), delay_ms=delay,
                                  files_per_trigger=1)
    assert_same(got, con, payments.WINDOW_JOIN_SQL)


def test_session_stream_emits_the_closed_sessions(spark, odd):
    base, con = odd
    work = _scratch()
    delay = _disorder(con) + 1
    src = _land(spark, base, "click_log", "seq", os.path.join(work, "src"))
    got = jobs.session_count_stream(spark, src, os.path.join(work, "out"),
                                    os.path.join(work, "ckpt"), delay_ms=delay,
                                    files_per_trigger=1)
    watermark = con.execute("SELECT max(ts_ms) FROM click_log").fetchone()[0] - delay
    closed = f"SELECT * FROM ({windowed.SESSION_COUNT_SQL}) WHERE session_end_ms <= {watermark}"
    assert_same(got, con, closed)


def test_sliding_top_urls_stream_ranks_each_closed_window_once(spark, odd):
    base, con = odd
    work = _scratch()
    delay = _disorder(con) + 1
    src = _land(spark, base, "click_log", "seq", os.path.join(work, "src"))
    got = jobs.sliding_top_urls_stream(spark, src, os.path.join(work, "out"),
                                       os.path.join(work, "ckpt"), delay_ms=delay,
                                       files_per_trigger=1)
    watermark = con.execute("SELECT max(ts_ms) FROM click_log").fetchone()[0] - delay
    closed = f"SELECT * FROM ({windowed.SLIDING_TOP_URLS_SQL}) WHERE window_end_ms <= {watermark}"
    assert con.execute(f"SELECT count(*) FROM ({closed})").fetchone()[0] > 0
    assert_same(got, con, closed)


def test_history_join_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src = os.path.join(work, "src")
    _land(spark, base, "app_payments", "seq", src)
    _land(spark, base, "provider_payments", "seq", src)
    got = jobs.history_join_stream(spark, src, os.path.join(work, "out"),
                                   os.path.join(work, "ckpt"), files_per_trigger=1)
    assert_same(got, con, payments.HISTORY_JOIN_SQL)


def test_union_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src = os.path.join(work, "src")
    _land(spark, base, "click_log", "seq", src)
    _land(spark, base, "click_lines", "line_id", src)
    got = jobs.union_click_streams(spark, src, os.path.join(work, "out"),
                                   os.path.join(work, "ckpt"), files_per_trigger=1)
    assert_same(got, con, feeds.UNION_STREAMS_SQL)


def test_reconcile_stream_gives_the_batch_outcomes(spark, odd):
    base, con = odd
    work = _scratch()
    src = os.path.join(work, "src")
    _land(spark, base, "app_payments", "seq", src)
    _land(spark, base, "provider_payments", "seq", src)
    delay = max(_disorder(con, "app_payments"), _disorder(con, "provider_payments")) + 1
    last = con.execute("SELECT greatest((SELECT max(ts_ms) FROM app_payments), "
                       "(SELECT max(ts_ms) FROM provider_payments))").fetchone()[0]
    # made-up closing rows, far enough ahead that the final watermark passes
    # every real order's deadline
    end = last + delay + 100_000
    for name, row in (("app_payments", ("closing-order", "nobody", "app", end, 10**15)),
                      ("provider_payments", ("closing-order", "app", "paid", end, 10**15))):
        spark.createDataFrame([row], read_table(spark, base, name).schema) \
            .coalesce(1).write.mode("append").parquet(table_path(src, name))
    got = jobs.payment_reconcile_stream(spark, src, os.path.join(work, "out"),
                                        os.path.join(work, "ckpt"), delay_ms=delay,
                                        files_per_trigger=1)
    got = got.where((F.col("order_id") != "closing-order") | F.col("order_id").isNull())
    assert_same(got, con, payments.PAYMENT_RECONCILE_SQL)


def test_pattern_stream_matches_batch(spark, odd):
    base, con = odd
    work = _scratch()
    src = _land(spark, base, "action_log", "seq", os.path.join(work, "src"))
    read_table(spark, base, "action_rules").write.parquet(table_path(src, "action_rules"))
    assert con.execute(f"SELECT count(*) FROM ({payments.BEHAVIOR_PATTERN_MATCH_SQL})") \
        .fetchone()[0] > 0
    got = jobs.behavior_pattern_stream(spark, src, os.path.join(work, "out"),
                                       os.path.join(work, "ckpt"), files_per_trigger=1)
    assert_same(got, con, payments.BEHAVIOR_PATTERN_MATCH_SQL)


def test_reconcile_stream_keeps_orders_without_id_apart(spark):
    # made-up payments: a match, a pair too far apart, a repeated app event,
    # a provider-only order, an app row without a time, and rows without an
    # order id on both sides that a join would never pair
    app = [("m", "u1", "app", 10_000, 1), ("far", "u2", "app", 10_000, 2),
           ("m", "u1", "app", 12_000, 3), (None, "u3", "app", 20_000, 4),
           ("m", "u1", "app", 10_000, 5), ("t", "u4", "app", None, 6)]
    prov = [("m", "app", "paid", 13_000, 1), ("far", "app", "paid", 40_000, 2),
            (None, "app", "paid", 20_500, 3), ("p", "app", "paid", 30_000, 4)]
    end = 10_000_000
    work = _scratch()
    src = os.path.join(work, "src")
    for name, rows in (("app_payments", app), ("provider_payments", prov)):
        schema = read_table(spark, data_dir("odd"), name).schema
        for part in (rows[:3], rows[3:], [("closing-order", "app", "paid", end, 99)
                                          if name == "provider_payments" else
                                          ("closing-order", "nobody", "app", end, 99)]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append") \
                .parquet(table_path(src, name))
            time.sleep(0.05)
    got = jobs.payment_reconcile_stream(spark, src, os.path.join(work, "out"),
                                        os.path.join(work, "ckpt"), delay_ms=100_000,
                                        files_per_trigger=1)
    got = got.where((F.col("order_id") != "closing-order") | F.col("order_id").isNull())
    rows = sorted((r.order_id or "", r.outcome, r.app_ts_ms, r.provider_ts_ms)
                  for r in got.collect())
    assert rows == [("", "app_only", 20_000, None), ("", "provider_only", None, 20_500),
                    ("far", "app_only", 10_000, None), ("far", "provider_only", None, 40_000),
                    ("m", "matched", 10_000, 13_000), ("p", "provider_only", None, 30_000)]
