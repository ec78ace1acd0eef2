"""Traffic reports and sketches: the hourly report, approximate distinct
users, heavy-hitter urls, arrival-delay quantiles, and user window logic.

Sketches are Spark's mergeable aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), combined on the map
side, so their state per group is a fixed size whatever the traffic.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import floor_to
from clickweave.operators import ranking, windows
from clickweave.session import ship_code
from clickweave.sources.tables import app_orders, clicks

HOUR_MS = 3_600_000


def hourly_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """Per hour with a click or an order: ``hour_start_ms, pv, uv, orders,
    conversion, top_url, top_url_cnt``.

    Page views, users and url counts are one pass over the clicks; the top
    url is the least ``(-count, url)`` per hour, an aggregate rather than a
    ranking.  Orders are counted separately and the two hourly tables (one
    row per hour each) are joined."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"]) \
        .where(F.col("ts_ms").isNotNull()).withColumn("h", floor_to("ts_ms", HOUR_MS))
    traffic = c.groupBy("h").agg(F.count(F.lit(1)).alias("pv"),
                                 F.count_distinct("user_name").alias("uv"))
    per_url = c.where(F.col("url").isNotNull()).groupBy("h", "url").agg(
        F.count(F.lit(1)).alias("n"))
    top = per_url.groupBy("h").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("url"))).alias("t"))
    o = app_orders(spark, base, ["order_id", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    orders = o.groupBy(floor_to("ts_ms", HOUR_MS).alias("h")).agg(
        F.count(F.lit(1)).alias("orders"))
    j = traffic.join(top, "h", "left").join(orders, "h", "full_outer")
    pv = F.coalesce("pv", F.lit(0)).cast("long")
    uv = F.coalesce("uv", F.lit(0)).cast("long")
    n_orders = F.coalesce("orders", F.lit(0)).cast("long")
    return j.select(
        F.col("h").alias("hour_start_ms"), pv.alias("pv"), uv.alias("uv"),
        n_orders.alias("orders"),
        F.when(uv > 0, n_orders.cast("double") / uv).alias("conversion"),
        F.col("t.url").alias("top_url"), (-F.col("t.neg")).alias("top_url_cnt"))


HOURLY_TRAFFIC_REPORT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
t AS (SELECT (ts_ms // 3600000) * 3600000 AS h, count(*) AS pv, count(DISTINCT user_name) AS uv
      FROM c GROUP BY 1),
u AS (SELECT (ts_ms // 3600000) * 3600000 AS h, url, count(*) AS n FROM c
      WHERE url IS NOT NULL GROUP BY 1, 2),
top AS (SELECT h, url, n FROM u QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, url) = 1),
o AS (SELECT (ts_ms // 3600000) * 3600000 AS h, count(*) AS orders
      FROM (SELECT DISTINCT order_id, ts_ms FROM app_payments WHERE ts_ms IS NOT NULL) GROUP BY 1)
SELECT coalesce(t.h, o.h) AS hour_start_ms, coalesce(pv, 0)::BIGINT AS pv,
       coalesce(uv, 0)::BIGINT AS uv, coalesce(orders, 0)::BIGINT AS orders,
       CASE WHEN coalesce(uv, 0) > 0 THEN coalesce(orders, 0)::DOUBLE / uv END AS conversion,
       top.url AS top_url, top.n::BIGINT AS top_url_cnt
FROM t LEFT JOIN top ON t.h = top.h FULL OUTER JOIN o ON t.h = o.h
"""


def approx_window_uv(spark: SparkSession, base: str, size: int = HOUR_MS,
                     rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per tumbling window: ``window_start_ms,
    window_end_ms, uv_approx``.  HyperLogLog++ with relative standard
    deviation ``rsd``; sketches merge, so the answer does not depend on how
    the input is split."""
    c = clicks(spark, base, ["seq", "user_name", "ts_ms"]).where(
        F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    return windows.with_window(c, size).groupBy("window_start_ms", "window_end_ms").agg(
        F.approx_count_distinct("user_name", rsd).alias("uv_approx"))


def approx_hourly_top_urls(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest urls per hour with their counts: ``hour_start_ms,
    url, est_cnt, rn``.

    The count per (hour, url) is exact and costs one partial aggregate:
    map-side combining leaves at most one row per hour, url and task for the
    shuffle, however many clicks a url has, and the ranking is a bounded
    top-``k`` per hour.  ``est_cnt`` is therefore within any error bound."""
    c = clicks(spark, base, ["seq", "url", "ts_ms"]).where(
        F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    counts = c.groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_start_ms"), "url").agg(
        F.count(F.lit(1)).alias("est_cnt"))
    ranked = ranking.rank_within(counts, ["hour_start_ms"],
                                 [F.col("est_cnt").desc(), F.col("url").asc()], k)
    return ranked.select("hour_start_ms", "url", "est_cnt", F.col("rn").cast("int"))


APPROX_HOURLY_TOP_URLS_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
u AS (SELECT (ts_ms // 3600000) * 3600000 AS hour_start_ms, url, count(*)::BIGINT AS est_cnt
      FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start_ms ORDER BY est_cnt DESC, url) AS rn FROM u)
SELECT hour_start_ms, url, est_cnt, rn::INTEGER AS rn FROM r WHERE rn <= 10
"""


def approx_arrival_delay_quantiles(spark: SparkSession, base: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per arrival hour: ``hour_start_ms, n, p50_ms, p90_ms, p99_ms, max_ms``
    of the delay ``ingest_ts - ts_ms``.  Quantiles come from
    ``percentile_approx`` with rank error at most ``1 / accuracy``."""
    c = clicks(spark, base, ["seq", "ts_ms", "ingest_ts"]).where(F.col("ts_ms").isNotNull())
    arrived = F.unix_millis("ingest_ts")
    d = c.select(floor_to(arrived, HOUR_MS).alias("hour_start_ms"),
                 (arrived - F.col("ts_ms")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("hour_start_ms").agg(F.count(F.lit(1)).alias("n"), q.alias("q"),
                                         F.max("delay").alias("max_ms"))
    return agg.select("hour_start_ms", "n", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"), "max_ms")

# --- user window logic --------------------------------------------------------------


def window_apply(df: DataFrame, key: str, size: int, aggs: list[Column],
                 process: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                 slide: int | None = None) -> DataFrame:
    """User window logic in two parts: an incremental aggregate (``aggs``,
    built-in aggregate columns combined on the map side) per key and window,
    and a ``process`` function that sees each key, its window bounds and
    the aggregate result, as pandas batches.  No window's raw rows are ever
    gathered."""
    ship_code()
    agg = windows.with_window(df, size, slide).groupBy(
        key, "window_start_ms", "window_end_ms").agg(*aggs)

    def run(batches):
        for b in batches:
            yield process(b)
    return agg.mapInPandas(run, schema)


def _url_view(b: pd.DataFrame) -> pd.DataFrame:
    return b[["url", "window_start_ms", "window_end_ms", "cnt"]]


def window_apply_url_views(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Url views per tumbling window written as user window logic: a count
    aggregate plus a function that emits the url with its window bounds."""
    c = clicks(spark, base, ["seq", "url", "ts_ms"]).where(
        F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    return window_apply(c, "url", size, [F.count(F.lit(1)).alias("cnt")], _url_view,
                        "url string, window_start_ms long, window_end_ms long, cnt long")


WINDOW_APPLY_URL_VIEWS_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log
           WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT url, (ts_ms // 10000) * 10000 AS window_start_ms,
       (ts_ms // 10000) * 10000 + 10000 AS window_end_ms, count(*)::BIGINT AS cnt
FROM c GROUP BY ALL
"""
