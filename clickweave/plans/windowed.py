"""Event-time window jobs over the click feed: tumbling, sliding, session
and cumulating windows, page views and unique visitors, and window top-N.

Each job takes the folder holding the raw tables and returns a DataFrame.
Windows are ``[start, end)`` in epoch milliseconds aligned to epoch 0, and
no click is dropped as late: the batch form sees the whole input, which is
what a stream sees once every window has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import floor_to
from clickweave.operators import ranking, windows
from clickweave.session import use_utc
from clickweave.sources.tables import clicks


def _timed_clicks(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return clicks(spark, base, ["seq", "ts_ms", *cols]).where(F.col("ts_ms").isNotNull())


def url_view_count(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Views per url and tumbling window: ``url, cnt, window_start_ms,
    window_end_ms``."""
    c = _timed_clicks(spark, base, "url").where(F.col("url").isNotNull())
    return windows.window_count(c, "url", size).select(
        "url", "cnt", "window_start_ms", "window_end_ms")


URL_VIEW_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log
           WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT url, count(*)::BIGINT AS cnt, (ts_ms // 10000) * 10000 AS window_start_ms,
       (ts_ms // 10000) * 10000 + 10000 AS window_end_ms
FROM c GROUP BY ALL
"""


def timer_window_count(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Tumbling url counts as a timer-driven keyed job emits them: one count
    per url and window, emitted once when the window's timer fires.

    In batch every timer has fired by the end of input, so the result is the
    plain windowed count; the stream form lives in
    :mod:`clickweave.streaming.jobs`."""
    return url_view_count(spark, base, size)


def tumbling_user_count(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Clicks per user and tumbling window."""
    c = _timed_clicks(spark, base, "user_name").where(F.col("user_name").isNotNull())
    return windows.window_count(c, "user_name", size).select(
        "user_name", "window_start_ms", "window_end_ms", "cnt")


TUMBLING_USER_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT user_name, (ts_ms // 10000) * 10000 AS window_start_ms,
       (ts_ms // 10000) * 10000 + 10000 AS window_end_ms, count(*)::BIGINT AS cnt
FROM c GROUP BY ALL
"""


def window_avg_timestamp(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Integer mean click time per user and tumbling window."""
    c = _timed_clicks(spark, base, "user_name").where(F.col("user_name").isNotNull())
    return windows.window_avg(c, "user_name", size).select(
        "user_name", "window_start_ms", "window_end_ms", "avg_ts")


WINDOW_AVG_TIMESTAMP_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT user_name, (ts_ms // 10000) * 10000 AS window_start_ms,
       (ts_ms // 10000) * 10000 + 10000 AS window_end_ms,
       floor(sum(ts_ms::HUGEINT) / count(*))::BIGINT AS avg_ts
FROM c GROUP BY ALL
"""


def window_uv(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Exact distinct users per tumbling window over all traffic."""
    c = _timed_clicks(spark, base, "user_name").where(F.col("user_name").isNotNull())
    return windows.window_pv_uv(c, size).select("window_start_ms", "window_end_ms", "uv")


WINDOW_UV_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT (ts_ms // 10000) * 10000 AS window_start_ms,
       (ts_ms // 10000) * 10000 + 10000 AS window_end_ms,
       count(DISTINCT user_name)::BIGINT AS uv
FROM c GROUP BY ALL
"""


def window_pv_uv(spark: SparkSession, base: str, size: int = 10_000) -> DataFrame:
    """Page views (every click) and distinct non-null users per tumbling window."""
    c = _timed_clicks(spark, base, "user_name")
    return windows.window_pv_uv(c, size).select(
        "window_start_ms", "window_end_ms", "pv", "uv")


WINDOW_PV_UV_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log WHERE ts_ms IS NOT NULL)
SELECT (ts_ms // 10000) * 10000 AS window_start_ms,
       (ts_ms // 10000) * 10000 + 10000 AS window_end_ms,
       count(*)::BIGINT AS pv, count(DISTINCT user_name)::BIGINT AS uv
FROM c GROUP BY ALL
"""


def sliding_pv_per_uv(spark: SparkSession, base: str, size: int = 10_000,
                      slide: int = 2_000) -> DataFrame:
    """Page views per distinct user in sliding windows."""
    c = _timed_clicks(spark, base, "user_name")
    agg = windows.window_pv_uv(c, size, slide)
    ratio = F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv"))
    return agg.select("window_start_ms", "window_end_ms", "pv", "uv",
                      ratio.alias("pv_per_uv"))


SLIDING_PV_PER_UV_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
w AS (SELECT c.*, s AS window_start_ms FROM c,
      generate_series((ts_ms // 2000) * 2000 - 8000, (ts_ms // 2000) * 2000, 2000) AS g(s))
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms,
       count(*)::BIGINT AS pv, count(DISTINCT user_name)::BIGINT AS uv,
       CASE WHEN count(DISTINCT user_name) > 0
            THEN count(*)::DOUBLE / count(DISTINCT user_name) END AS pv_per_uv
FROM w GROUP BY ALL
"""


def sliding_count(spark: SparkSession, base: str, key: str = "url",
                  size: int = 10_000, slide: int = 5_000) -> DataFrame:
    """Clicks per key (``url`` or ``user_name``) and sliding window."""
    c = _timed_clicks(spark, base, key).where(F.col(key).isNotNull())
    return windows.window_count(c, key, size, slide).select(
        F.col(key).alias("key"), "window_start_ms", "window_end_ms", "cnt")


SLIDING_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log
           WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT c.*, s AS window_start_ms FROM c,
      generate_series((ts_ms // 5000) * 5000 - 5000, (ts_ms // 5000) * 5000, 5000) AS g(s))
SELECT url AS key, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       count(*)::BIGINT AS cnt
FROM w GROUP BY ALL
"""


def session_count(spark: SparkSession, base: str, gap: int = 10) -> DataFrame:
    """Clicks per user session; a session closes after more than ``gap`` ms
    without a click and spans ``[first, last + gap)``."""
    c = _timed_clicks(spark, base, "user_name").where(F.col("user_name").isNotNull())
    return windows.session_count(c, "user_name", gap).select(
        "user_name", "session_start_ms", "session_end_ms", "cnt")


SESSION_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 10 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_name, min(ts_ms) AS session_start_ms, max(ts_ms) + 10 AS session_end_ms,
       count(*)::BIGINT AS cnt
FROM s GROUP BY user_name, sid
"""


def sql_tumble(spark: SparkSession, base: str, view: str = "clicks_et") -> DataFrame:
    """SQL group window: clicks per user and tumbling 10 s window of the
    whole-second event time, with the window end as a timestamp.

    The click table is declared as a view with a computed event-time column
    ``et`` and a watermark, and the grouping is one SQL statement."""
    use_utc(spark)
    from clickweave.plans.tables import declare_click_table
    declare_click_table(spark, base, view, whole_seconds=True)
    return spark.sql(f"""
        SELECT user_name, count(*) AS cnt, window.end AS end_t
        FROM {view}
        WHERE et IS NOT NULL
        GROUP BY user_name, window(et, '10 seconds')
    """)


SQL_TUMBLE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log WHERE ts_ms IS NOT NULL)
SELECT user_name, count(*)::BIGINT AS cnt,
       make_timestamp(((ts_ms // 10000) * 10000 + 10000) * 1000) AS end_t
FROM c GROUP BY ALL
"""


def cumulate_count(spark: SparkSession, base: str, step: int = 10_000,
                   size: int = 30_000) -> DataFrame:
    """Cumulating windows: per user, counts over the first ``step``,
    ``2*step``, ... ms of each ``size`` window of the whole-second event time."""
    c = _timed_clicks(spark, base, "user_name").withColumn(
        "et_ms", floor_to("ts_ms", 1000))
    return windows.cumulate_count(c, "user_name", step, size, ts="et_ms").select(
        "user_name", "window_start_ms", "window_end_ms", "cnt")


CUMULATE_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, (ts_ms // 1000) * 1000 AS t FROM click_log
           WHERE ts_ms IS NOT NULL),
w AS (SELECT c.*, (t // 30000) * 30000 AS window_start_ms, e AS window_end_ms FROM c,
      generate_series((t // 10000) * 10000 + 10000, (t // 30000) * 30000 + 30000, 10000) AS g(e))
SELECT user_name, window_start_ms, window_end_ms, count(*)::BIGINT AS cnt
FROM w GROUP BY ALL
"""


def sliding_top_urls(spark: SparkSession, base: str, n: int = 1, size: int = 10_000,
                     slide: int = 5_000) -> DataFrame:
    """The ``n`` most viewed urls of each sliding window, ranked by count
    descending then url ascending: ``window_start_ms, window_end_ms, rn,
    url, cnt``.

    Counting is a map-side-combined aggregate on ``(window, url)``; the rank
    filter becomes a per-partition group limit, so at most ``n`` rows per
    window and map task reach the final sort."""
    c = _timed_clicks(spark, base, "url").where(F.col("url").isNotNull())
    counts = windows.window_count(c, "url", size, slide)
    ranked = ranking.rank_within(counts, ["window_start_ms"],
                                 [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_start_ms", "window_end_ms",
                         F.col("rn").cast("int").alias("rn"), "url", "cnt")


SLIDING_TOP_URLS_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log
           WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT url, s AS window_start_ms FROM c,
      generate_series((ts_ms // 5000) * 5000 - 5000, (ts_ms // 5000) * 5000, 5000) AS g(s)),
k AS (SELECT window_start_ms, url, count(*)::BIGINT AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url) AS rn FROM k)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, rn::INTEGER AS rn, url, cnt
FROM r WHERE rn <= 1
"""


def all_window_top_urls(spark: SparkSession, base: str, n: int = 2, size: int = 10_000,
                        slide: int = 5_000) -> DataFrame:
    """One record per sliding window listing its ``n`` most viewed urls with
    their counts, as an array ``top`` of ``(url, cnt)`` in rank order."""
    c = _timed_clicks(spark, base, "url").where(F.col("url").isNotNull())
    counts = windows.window_count(c, "url", size, slide)
    ranked = ranking.rank_within(counts, ["window_start_ms"],
                                 [F.col("cnt").desc(), F.col("url").asc()], n)
    item = F.struct(F.col("rn"), F.struct(F.col("url"), F.col("cnt")).alias("it"))
    return ranked.groupBy("window_start_ms", "window_end_ms").agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda x: x["it"]).alias("top"))


ALL_WINDOW_TOP_URLS_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log
           WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT url, s AS window_start_ms FROM c,
      generate_series((ts_ms // 5000) * 5000 - 5000, (ts_ms // 5000) * 5000, 5000) AS g(s)),
k AS (SELECT window_start_ms, url, count(*)::BIGINT AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url) AS rn FROM k)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms,
       list({'url': url, 'cnt': cnt} ORDER BY rn) AS top
FROM r WHERE rn <= 2 GROUP BY window_start_ms
"""


def window_top_n_users(spark: SparkSession, base: str, n: int = 2,
                       view: str = "clicks_by_window") -> DataFrame:
    """SQL top ``n`` users per tumbling 10 s window, a null name counted as
    its own user and ranked after all names."""
    use_utc(spark)
    c = _timed_clicks(spark, base, "user_name")
    c.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT user_name, window_end_ms, cnt, CAST(rn AS INT) AS rn FROM (
          SELECT user_name, window_end_ms, cnt,
                 row_number() OVER (PARTITION BY window_end_ms
                                    ORDER BY cnt DESC, user_name ASC NULLS LAST) AS rn
          FROM (SELECT user_name, ts_ms - pmod(ts_ms, 10000) + 10000 AS window_end_ms,
                       count(*) AS cnt
                FROM {view} GROUP BY 1, 2))
        WHERE rn <= {int(n)}
    """)


WINDOW_TOP_N_USERS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
k AS (SELECT user_name, (ts_ms // 10000) * 10000 + 10000 AS window_end_ms,
             count(*)::BIGINT AS cnt FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end_ms
                                   ORDER BY cnt DESC, user_name ASC NULLS LAST) AS rn FROM k)
SELECT user_name, window_end_ms, cnt, rn::INTEGER AS rn FROM r WHERE rn <= 2
"""
