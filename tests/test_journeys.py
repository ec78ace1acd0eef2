"""Visits, retention and payments of made-up users, with the rows that they should give."""

import datetime as dt
import tempfile

import pytest

from clickweave.operators import windows
from clickweave.plans import journeys, payments, prediction
from clickweave.schemas import TABLES
from clickweave.sources.tables import table_path

MINUTE, DAY = 60_000, 86_400_000
JAN_1, JAN_2, JAN_3 = (dt.date(1970, 1, d) for d in (1, 2, 3))


@pytest.fixture(scope="module")
def shop(spark):
    """Ann sees a product, then the cart, and pays.  Bob opens the cart first, so
    it does not count, and comes back a day later.  Cy's click has no url."""
    clicks = [("ann", "/home", 0), ("ann", "/prod?id=1", MINUTE), ("ann", "/cart", 2 * MINUTE), ("ann", "/home", 90 * MINUTE),
              ("bob", "/cart", 0), ("bob", "/prod?id=2", MINUTE), ("bob", "/prod?id=3", DAY), ("bob", "/cart", DAY),
              ("cy", None, DAY), (None, "/home", 5), ("ann", "/lost", None)]
    rows = [(i, user, url, ts, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=(ts or 0) + (DAY if url == "/home" else 0)))
            for i, (user, url, ts) in enumerate(clicks)]
    orders = [("o1", "ann", "app", 3 * MINUTE, 50), ("o2", "bob", "app", 2 * MINUTE, 51), ("o3", "dee", "app", None, 52),
              ("o1", "ann", "app", 3 * MINUTE, 50)]
    notices = [("o1", "wallet", " SUCCESS\t", 1, 60), ("o1", "wallet", "success", 1, 61), ("o1", "wallet", "success", 1, 61),
               ("o2", "wallet", "failed", None, 62), ("o9", "wallet", "success", 1, 63), ("o8", "wallet", "pending", 1, 64)]
    base = tempfile.mkdtemp(prefix="shop-", dir="/tmp")
    # Each click is delivered twice.
    for name, given in (("click_log", rows * 2), ("app_payments", orders), ("provider_payments", notices)):
        spark.createDataFrame(given, TABLES[name]).write.parquet(table_path(base, name))
    return base


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_purchase_funnel(spark, shop):
    assert rows(journeys.purchase_funnel(spark, shop)) == [(JAN_1, 3, 2, 1, 1), (JAN_2, 2, 1, 1, 0)]


def test_page_transitions(spark, shop):
    assert rows(journeys.page_transitions(spark, shop)) == sorted([
        (None, "/home", 2, 1), ("/home", "/prod", 1, 1), ("/prod", "/cart", 2, 2), ("/cart", None, 2, 2), ("/home", None, 1, 1),
        (None, "/cart", 1, 1), ("/cart", "/prod", 1, 1), ("/prod", None, 1, 1), (None, "/prod", 1, 1)], key=repr)


def test_user_retention(spark, shop):
    assert rows(journeys.user_retention(spark, shop)) == [(JAN_1, 0, 2, 2, 1.0), (JAN_1, 1, 1, 2, 0.5), (JAN_2, 0, 1, 1, 1.0)]


def test_payment_exceptions(spark, shop):
    assert rows(journeys.payment_exceptions(spark, shop)) == [
        ("o1", "paid_twice", 2, 2), ("o2", "not_successful", 1, 0), ("o3", "no_notice", 0, 0), ("o9", "unknown_order", 1, 1)]


def test_daily_urls_in_any_order_and_again(spark, shop):
    folder = f"{shop}/daily"
    want = [(JAN_1, "/cart", 2, 0, JAN_1), (JAN_1, "/home", 3, 3, JAN_2), (JAN_1, "/prod?id=1", 1, 0, JAN_1),
            (JAN_1, "/prod?id=2", 1, 0, JAN_1), (JAN_2, "/cart", 1, 0, JAN_2), (JAN_2, "/prod?id=3", 1, 0, JAN_2)]
    first = journeys.daily_url_backfill(spark, shop, folder, days=["1970-01-02"])
    assert rows(first) == [(JAN_1, "/home", 3, 3, JAN_2), *want[4:]]
    assert rows(journeys.daily_url_backfill(spark, shop, folder, days=["1970-01-01", "1970-01-02"])) == want


@pytest.mark.parametrize("query,term", [
    ("q=red+shoe", "red shoe"), ("q=%C3%A9t%c3%a9&q=no", "été"), ("page=2&q=a=b", "a=b"), ("xq=1", None), ("q=", ""), ("", None),
    ("q=50%+off", "50%+off"), ("q=%zz", "%zz"), ("q=%+1", "%+1"), ("q=%C3+a", "%C3+a"), ("q=%EF%BF%BD\ufffd", "\ufffd\ufffd"),
    ("q=%C3%EF%BF%BD", "%C3%EF%BF%BD"), ("&" * 5000 + "q=靴?", "靴?"), ("q=a%26b%00", "a&b\0")])
def test_search_term(spark, query, term):
    # made-up searches
    urls = spark.createDataFrame([("/search?" + query,), ("/prod?" + query,), (None,)], "url string")
    assert [r[0] for r in urls.select(journeys.search_term("url")).collect()] == [term, None, None]


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up days on which only users who open the cart pay, after one search each."""
    base = tempfile.mkdtemp(prefix="visits-", dir="/tmp")
    clicks, orders = [], []
    for user in range(80):
        at, pays = user % 8 * DAY, user % 3 == 0
        pages = ["/search?q=hat", "/prod?id=1"] + ["/cart"] * pays if user else ["/search?q=hat", "/search?q=%68at", "/prod?id=1", "/cart"]
        clicks += [(100 * user + i, f"u{user}", page, at + i * MINUTE, None) for i, page in enumerate(pages)]
        orders += [(f"o{user}", f"u{user}", "app", at + 4 * MINUTE, 9000 + user)] * pays
    clicks += [(9500, "slow", "/search?q=hat", 0, None), (9501, "slow", "/prod?id=1", 31 * MINUTE, None)]
    spark.createDataFrame(clicks * 2, TABLES["click_log"]).write.parquet(table_path(base, "click_log"))
    spark.createDataFrame(orders, TABLES["app_payments"]).write.parquet(table_path(base, "app_payments"))
    return base


def test_search_terms_that_lead_to_a_product(spark, visits):
    # One user searches twice before the product, and one sees it too late.
    assert rows(journeys.search_term_report(spark, visits)) == [("hat", 82, 81, 80)]


def test_purchase_prediction(spark, visits):
    got = prediction.purchase_prediction(spark, visits, split_ms=4 * DAY).collect()
    assert len(got) == 40 and {r.session_start_ms // DAY for r in got} == {4, 5, 6, 7}
    assert all(r.bought == (int(r.user_name[1:]) % 3 == 0) and (r.score > 0.9) == r.bought for r in got)


def test_purchase_prediction_with_nothing_to_learn(spark, visits):
    got = prediction.purchase_prediction(spark, visits, split_ms=0).collect()
    assert len(got) == 82 and {r.score for r in got} == {None}


def test_purchase_prediction_when_nobody_has_bought(spark, visits):
    base = tempfile.mkdtemp(prefix="visits-", dir="/tmp")
    spark.read.parquet(table_path(visits, "click_log")).write.parquet(table_path(base, "click_log"))
    spark.createDataFrame([], TABLES["app_payments"]).write.parquet(table_path(base, "app_payments"))
    got = prediction.purchase_prediction(spark, base, split_ms=4 * DAY).collect()
    assert len(got) == 40 and all(not r.bought and r.score < 0.01 for r in got)


def test_page_transitions_pass_over_the_clicks_once(spark, shop):
    plan = journeys.page_transitions(spark, shop)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


@pytest.fixture(scope="module")
def busy(spark):
    """Two visits of 500 clicks each, a second apart and delivered twice, and an
    order after each, of which the second comes too late."""
    clicks = [(v * 1000 + i, "ann", ("/prod?id=1", "/cart", None)[i % 3], v * DAY + i * 1000, dt.datetime(1970, 1, 3)) for v in (0, 1) for i in range(500)]
    orders = [("o1", "ann", "app", 499_000 + 30 * MINUTE - 1, 1), ("o2", "ann", "app", DAY + 499_000 + 30 * MINUTE, 2)]
    base = tempfile.mkdtemp(prefix="busy-", dir="/tmp")
    for name, given in (("click_log", clicks * 2), ("app_payments", orders * 2)):
        spark.createDataFrame(given, TABLES[name]).write.parquet(table_path(base, name))
    return base


def scanned(monkeypatch):
    """Counts of the rows that sessions are found from."""
    counts, scan = [], windows.keyed_previous
    monkeypatch.setattr(windows, "keyed_previous", lambda df, *a, **k: counts.append(df.count()) or scan(df, *a, **k))
    return counts


def test_session_summary_finds_sessions_from_spans(spark, busy, monkeypatch):
    counts = scanned(monkeypatch)
    end = 499_000 + 30 * MINUTE
    assert rows(payments.session_summary(spark, busy)) == [("ann", 0, end, 500, 2, 1), ("ann", DAY, DAY + end, 500, 2, 0)]
    assert counts == [2]


def test_purchase_prediction_finds_sessions_from_spans(spark, busy, monkeypatch):
    counts = scanned(monkeypatch)
    assert rows(prediction.purchase_prediction(spark, busy, split_ms=0)) == [("ann", 0, True, None), ("ann", DAY, False, None)]
    assert counts == [2]


def test_purchase_funnel_finds_sessions_from_spans(spark, busy, monkeypatch):
    counts = scanned(monkeypatch)
    assert rows(journeys.purchase_funnel(spark, busy)) == [(JAN_1, 1, 1, 1, 1), (JAN_2, 1, 1, 1, 0)]
    assert counts == [2]


def test_sliding_users_are_counted_without_a_row_per_window(spark):
    """Also across the end of an hour, where users are followed anew."""
    hour = 60 * MINUTE
    clicks = [(("ann", "bob", None)[i * i % 3 if i % 4 else 2], hour - 40_000 + i * i * 37 % 80_000) for i in range(200)]
    want = {}
    for user, t in clicks:
        for start in range(t // 2000 * 2000 - 8000, t + 1, 2000):
            want.setdefault(start, []).append(user)
    got = windows.window_pv_uv(spark.createDataFrame(clicks, "user_name string, ts_ms long"), 10_000, 2_000)
    assert rows(got) == sorted(((s, s + 10_000, len(u), len({*u} - {None})) for s, u in want.items()), key=repr)
    assert "count(distinct" not in got._jdf.queryExecution().analyzed().toString()
