"""Streams that give a result when it closes: with files that land over two runs,
all rows of the batch jobs come once, and late rows are kept."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickweave.plans import payments, running, windowed
from clickweave.sources.tables import read_table, table_path
from clickweave.streaming import alerts, jobs
from support import assert_same, data_dir, duck, run_in_two

CLICKS = [("click_log", "seq")]
PAYMENTS = [("app_payments", "seq"), ("provider_payments", "seq")]


@pytest.fixture(scope="module")
def odd():
    base = data_dir("odd")
    return base, duck(base)


def _delay(con, *tables):
    """More than any row lags behind an earlier one."""
    rows = " UNION ALL ".join(f"SELECT seq, ts_ms FROM {t}" for t in tables)
    return con.execute("SELECT 1 + max(newest - ts_ms) FROM (SELECT ts_ms, max(ts_ms) OVER (ORDER BY seq) AS newest "
                       f"FROM ({rows}))").fetchone()[0]


# Without a delay, most windows get late clicks.
@pytest.mark.parametrize("covered", [True, False])
def test_url_views_of_closed_windows(spark, odd, covered):
    base, con = odd
    got = run_in_two(spark, base, jobs.closed_window_counts_stream, CLICKS,
                     delay_ms=_delay(con, "click_log") if covered else 0, last={"end_of_input": True})
    assert_same(got, con, windowed.URL_VIEW_COUNT_SQL)


def test_cumulating_counts(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, jobs.cumulating_counts_stream, CLICKS, delay_ms=1000, last={"end_of_input": True})
    assert_same(got, con, windowed.CUMULATE_COUNT_SQL)


def test_top_urls_of_closed_windows(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, jobs.sliding_top_urls_stream, CLICKS, delay_ms=_delay(con, "click_log"), last={"end_of_input": True})
    assert_same(got, con, windowed.SLIDING_TOP_URLS_SQL)


def test_payments(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, jobs.payment_reconcile_stream, PAYMENTS, delay_ms=_delay(con, "app_payments", "provider_payments"),
                     last={"end_of_input": True})
    assert_same(got, con, payments.PAYMENT_RECONCILE_SQL)


def test_distinct_users_of_closed_windows(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, jobs.window_uv_stream, CLICKS, delay_ms=_delay(con, "click_log"), last={"end_of_input": True})
    assert_same(got, con, windowed.WINDOW_UV_SQL)


def test_top_users_so_far(spark, odd):
    base, con = odd
    assert_same(run_in_two(spark, base, jobs.top_users_stream, CLICKS), con, running.TOP_N_USERS_SQL)


def test_moving_average_in_event_time_order(spark, odd):
    base, con = odd
    # A click also waits for the end of its second.
    got = run_in_two(spark, base, jobs.moving_average_stream, CLICKS, delay_ms=_delay(con, "click_log") + 1000, last={"end_of_input": True})
    assert_same(got, con, running.MOVING_AVG_TS_SQL)


def test_word_occurrences_count_on_after_a_restart(spark, odd):
    base, con = odd
    assert_same(run_in_two(spark, base, jobs.word_occurrences_stream, [("word_lines", "line_id")]), con, running.STREAM_WORD_COUNT_SQL)


def test_abandoned_carts(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, alerts.abandoned_cart_alerts_stream, [CLICKS[0], PAYMENTS[0]],
                     delay_ms=_delay(con, "click_log", "app_payments"), last={"end_of_input": True})
    assert_same(got, con, alerts.ABANDONED_CART_ALERTS_SQL)


def _land(spark, source, name, rows):
    schema = read_table(spark, data_dir("odd"), name).schema
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table_path(source, name))


def test_clicks_after_a_ranking_are_kept(spark):
    # made-up clicks; the last comes after its windows were ranked
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out, checkpoint = (os.path.join(work, x) for x in ("source", "out", "checkpoint"))
    for seq, url, ts in ((1, "/a", 12_000), (2, "/b", 99_000), (3, "/c", 13_000)):
        _land(spark, source, "click_log", [(seq, "u", url, ts, None)])
        got = jobs.sliding_top_urls_stream(spark, source, out, checkpoint, delay_ms=5_000)
    assert sorted((r.window_start_ms, r.url) for r in got.collect()) == [(5_000, "/a"), (10_000, "/a")]
    late = spark.read.parquet(f"{out}/late")
    assert sorted((r.window_start_ms, r.url, r.cnt) for r in late.collect()) == [(5_000, "/c", 1), (10_000, "/c", 1)]


def test_a_finished_order_is_not_told_again(spark):
    # made-up payments: the order "m" is matched and freed before its second notice
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out, checkpoint = (os.path.join(work, x) for x in ("source", "out", "checkpoint"))
    app = [("m", "u", "app", 10_000, 1)], [("x", "u", "app", 90_000, 3)], [(None, "u", "app", 91_000, 6)]
    notices = [("m", "app", "pending", 11_000, 2)], [("y", "app", "success", 90_000, 4)], [("m", "app", "success", 92_000, 5)]
    for a, p in zip(app, notices):
        _land(spark, source, "app_payments", a)
        _land(spark, source, "provider_payments", p)
        got = jobs.payment_reconcile_stream(spark, source, out, checkpoint, delay_ms=1_000, end_of_input=a[0][0] is None)
    held = spark.read.parquet(f"{out}/groups").where((F.col("batch") == 2) & (F.col("order_id") == "m"))
    assert [(r.app_ts_ms, r.provider_ts_ms) for r in held.collect()] == [(None, 92_000)]
    assert sorted((r.order_id or "", r.outcome, r.app_ts_ms, r.provider_ts_ms) for r in got.collect()) == [
        ("", "app_only", 91_000, None), ("m", "matched", 10_000, 11_000), ("x", "app_only", 90_000, None), ("y", "provider_only", None, 90_000)]


def test_what_calls_off_a_cart_alert(spark):
    # made-up carts with a wait of 100 ms, over three runs
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out, checkpoint = (os.path.join(work, x) for x in ("source", "out", "checkpoint"))
    cart = lambda seq, user, ts, url="/cart": (seq, user, url, ts, None)
    paid = lambda user, ts: (f"{user}-{ts}", user, "app", ts, 900)
    runs = [
        # Paid at once; paid at the last moment; paid too late; paid before; opened again at the same time.
        ([cart(1, "at once", 150), cart(2, "just", 150), cart(3, "too late", 150), cart(4, "before", 150), cart(5, "twice", 150),
          cart(6, "twice", 150), cart(6, "twice", 150), cart(7, "browses", 150, "/cart?x")], [paid("at once", 150), paid("before", 149)]),
        # This cart comes after its payment, and a later one in the next stretch of time.
        ([cart(8, "payment first", 190), cart(9, "again", 199), cart(10, "again", 299)], [paid("just", 250), paid("too late", 251)]),
        ([cart(11, None, 5_000), cart(12, "late", 100), cart(13, "open", 5_000)], [paid("x", None)])]
    _land(spark, source, "app_payments", [paid("payment first", 200)])
    for i, (clicks, orders) in enumerate(runs):
        _land(spark, source, "click_log", clicks)
        _land(spark, source, "app_payments", orders)
        got = alerts.abandoned_cart_alerts_stream(spark, source, out, checkpoint, wait=100, delay_ms=60, end_of_input=i == 2)
        told = sorted((r.cart_seq, r.alert_ms) for r in got.collect())
        assert told == [[], [], [(3, 250), (4, 250), (6, 250), (10, 399), (13, 5_100)]][i]
    assert [r.seq for r in spark.read.parquet(f"{out}/late").collect()] == [12]
