"""Watermarks, late data and timers over the click feeds.

The watermark a row sees is a prefix maximum over arrival order, computed
by the blockwise scan of :mod:`clickweave.operators.scan`, so even the
global order never sits in one task.  Late-data classes follow the rule
of an event-time window with allowed lateness: a row is on time while the
watermark is below its window's last instant, a late update for another
``lateness`` ms, and too late after that.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import floor_to
from clickweave.operators.scan import DEFAULT_ROWS_PER_BLOCK, block_of, keyed_prefix
from clickweave.plans.tables import PARSED_CLICKS_SQL, parsed_clicks
from clickweave.session import checkpointed, ship_code
from clickweave.sources.tables import clicks, read_table

# --- watermarks -----------------------------------------------------------------


def with_watermark(df: DataFrame, order: str, delay: int, ts: str = "ts_ms",
                   name: str = "watermark_ms", newest: int | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: the bounded-out-of-orderness watermark before each row,
    ``M - delay - 1`` with ``M`` the greatest ``ts`` of the rows earlier in
    ``order`` (null before the first row).  Rows need a non-null ``ts``.
    ``newest`` is the greatest ``ts`` that came before all of ``df``."""
    block = block_of(df, order, rows_per_block)
    out = keyed_prefix(df, [], [order], block, {"__m": (F.col(ts), "max")}, inclusive=False)
    seen = F.greatest(F.col("__m"), F.lit(newest).cast("long"))
    return out.withColumn(name, seen - F.lit(delay + 1)).drop("__m")


def watermark_bounded(spark: SparkSession, base: str, delay: int = 2000) -> DataFrame:
    """Per click in arrival order: the watermark before it and whether it is
    late against it: ``seq, ts_ms, watermark_ms, late``."""
    c = clicks(spark, base, ["seq", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    w = with_watermark(c, "seq", delay)
    late = F.coalesce(F.col("ts_ms") <= F.col("watermark_ms"), F.lit(False))
    return w.select("seq", "ts_ms", "watermark_ms", late.alias("late"))


WATERMARK_BOUNDED_SQL = """
WITH c AS (SELECT DISTINCT seq, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
w AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) - 2001 AS watermark_ms FROM c)
SELECT seq, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS late FROM w
"""


def watermark_monotonic(spark: SparkSession, base: str) -> DataFrame:
    """The watermark for rising event times (delay 0) and the clicks that
    break the assumption: ``seq, ts_ms, watermark_ms, out_of_order``."""
    w = watermark_bounded(spark, base, delay=0)
    return w.withColumnRenamed("late", "out_of_order")


WATERMARK_MONOTONIC_SQL = """
WITH c AS (SELECT DISTINCT seq, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
w AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) - 1 AS watermark_ms FROM c)
SELECT seq, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS out_of_order FROM w
"""


def row_time_context(spark: SparkSession, base: str) -> DataFrame:
    """Per click, its url and event time with the watermark current when it
    is processed: ``seq, url, ts_ms, watermark_ms``.

    In batch every click is its own step, so this is the exact watermark of
    delay 0; a stream reports the (lower) watermark of its micro-batch."""
    c = clicks(spark, base, ["seq", "url", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    return with_watermark(c, "seq", 0).select("seq", "url", "ts_ms", "watermark_ms")


ROW_TIME_CONTEXT_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log WHERE ts_ms IS NOT NULL)
SELECT seq, url, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING) - 1 AS watermark_ms FROM c
"""

# --- late data --------------------------------------------------------------------------


def classify_lateness(df: DataFrame, order: str, size: int, delay: int,
                      lateness: int, ts: str = "ts_ms", newest: int | None = None,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms`` (tumbling) and ``lateness``:
    ``on_time``, ``late_update`` or ``too_late`` against the watermark
    before each row, where ``newest`` came before all of them."""
    w = with_watermark(df, order, delay, ts, "__wm", newest, rows_per_block)
    start = floor_to(ts, size)
    last = start + F.lit(size - 1)
    wm = F.col("__wm")
    cls = F.when(wm.isNull() | (wm < last), "on_time") \
        .when(wm < last + F.lit(lateness), "late_update").otherwise("too_late")
    return w.withColumn("window_start_ms", start) \
        .withColumn("window_end_ms", start + F.lit(size)) \
        .withColumn("lateness", cls).drop("__wm")


def _parsed_lateness(spark: SparkSession, base: str, size: int, delay: int,
                     lateness: int) -> DataFrame:
    return classify_lateness(parsed_clicks(spark, base), "line_id", size, delay, lateness)


def late_url_count(spark: SparkSession, base: str, size: int = 10_000,
                   delay: int = 2000, lateness: int = 60_000) -> DataFrame:
    """Tumbling url counts from the text feed with allowed lateness: ``url,
    window_start_ms, window_end_ms, cnt`` (accepted rows) and
    ``late_updates`` (rows that re-emitted the count)."""
    c = _parsed_lateness(spark, base, size, delay, lateness)
    kept = c.where(F.col("lateness") != "too_late")
    return kept.groupBy("url", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("lateness") == "late_update", 1)).alias("late_updates"))


_PARSED_LATENESS_SQL = "WITH " + PARSED_CLICKS_SQL + """,
w AS (SELECT *, max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND 1 PRECEDING) - 2001 AS wm,
             (ts_ms // 10000) * 10000 AS window_start_ms FROM parsed),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_start_ms + 9999 THEN 'on_time'
                     WHEN wm < window_start_ms + 9999 + 60000 THEN 'late_update'
                     ELSE 'too_late' END AS cls FROM w)
"""

LATE_URL_COUNT_SQL = _PARSED_LATENESS_SQL + """
SELECT url, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*)::BIGINT AS cnt,
       count(*) FILTER (WHERE cls = 'late_update')::BIGINT AS late_updates
FROM k WHERE cls <> 'too_late' GROUP BY ALL
"""


def late_side_output(spark: SparkSession, base: str, size: int = 10_000,
                     delay: int = 2000, lateness: int = 60_000) -> DataFrame:
    """The parsed rows that came after their window expired, unchanged:
    ``line_id, user_name, url, ts_ms``."""
    c = _parsed_lateness(spark, base, size, delay, lateness)
    return c.where(F.col("lateness") == "too_late").select(
        "line_id", "user_name", "url", "ts_ms")


LATE_SIDE_OUTPUT_SQL = _PARSED_LATENESS_SQL + """
SELECT line_id, user_name, url, ts_ms FROM k WHERE cls = 'too_late'
"""


def late_data_audit(spark: SparkSession, base: str, size: int = 10_000,
                    delay: int = 2000, lateness: int = 60_000) -> DataFrame:
    """Per tumbling window, clicks on time, late but accepted, and too late:
    ``window_start_ms, window_end_ms, on_time, late_updates, too_late``."""
    c = clicks(spark, base, ["seq", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    k = classify_lateness(c, "seq", size, delay, lateness)
    def n(v: str):
        return F.count(F.when(F.col("lateness") == v, 1))
    return k.groupBy("window_start_ms", "window_end_ms").agg(
        n("on_time").alias("on_time"), n("late_update").alias("late_updates"),
        n("too_late").alias("too_late"))


LATE_DATA_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT seq, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND 1 PRECEDING) - 2001 AS wm,
             (ts_ms // 10000) * 10000 AS s FROM c),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < s + 9999 THEN 'on_time'
                     WHEN wm < s + 9999 + 60000 THEN 'late_update' ELSE 'too_late' END AS cls FROM w)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms,
       count(*) FILTER (WHERE cls = 'on_time')::BIGINT AS on_time,
       count(*) FILTER (WHERE cls = 'late_update')::BIGINT AS late_updates,
       count(*) FILTER (WHERE cls = 'too_late')::BIGINT AS too_late
FROM k GROUP BY s
"""

# --- timers ------------------------------------------------------------------------------


def event_time_timer(spark: SparkSession, base: str, after: int = 10_000) -> DataFrame:
    """Per click an ``arrival`` row, and per user one ``timer`` row for each
    distinct time ``ts_ms + after`` (all fire by the end of input): ``kind,
    user_name, ts_ms, seq``."""
    c = clicks(spark, base, ["seq", "user_name", "ts_ms"]).where(
        F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    arrivals = c.select(F.lit("arrival").alias("kind"), "user_name", "ts_ms", "seq")
    timers = c.select("user_name", (F.col("ts_ms") + F.lit(after)).alias("ts_ms")).distinct() \
        .select(F.lit("timer").alias("kind"), "user_name", "ts_ms",
                F.lit(None).cast("long").alias("seq"))
    return arrivals.unionByName(timers)


EVENT_TIME_TIMER_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT 'arrival' AS kind, user_name, ts_ms, seq FROM c
UNION ALL
SELECT DISTINCT 'timer', user_name, ts_ms + 10000, NULL::BIGINT FROM c
"""


def processing_time_timer(spark: SparkSession, base: str, after: int = 10_000) -> DataFrame:
    """Per click an ``arrival`` row at its processing time (``ingest_ts``),
    and a ``timer`` row for each distinct ``time + after`` per user that
    some later arrival reaches; timers still pending at the end never fire:
    ``kind, user_name, time_ms, seq``."""
    c = clicks(spark, base, ["seq", "user_name", "ingest_ts"]).where(
        F.col("user_name").isNotNull()).select(
        "seq", "user_name", F.unix_millis("ingest_ts").alias("time_ms"))
    clock = c.agg(F.max("time_ms")).first()[0]
    arrivals = c.select(F.lit("arrival").alias("kind"), "user_name", "time_ms", "seq")
    timers = c.select("user_name", (F.col("time_ms") + F.lit(after)).alias("time_ms")) \
        .where(F.col("time_ms") <= F.lit(clock)).distinct() \
        .select(F.lit("timer").alias("kind"), "user_name", "time_ms",
                F.lit(None).cast("long").alias("seq"))
    return arrivals.unionByName(timers)


PROCESSING_TIME_TIMER_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, epoch_us(ingest_ts) // 1000 AS time_ms FROM click_log
           WHERE user_name IS NOT NULL)
SELECT 'arrival' AS kind, user_name, time_ms, seq FROM c
UNION ALL
SELECT DISTINCT 'timer', user_name, time_ms + 10000, NULL::BIGINT FROM c
WHERE time_ms + 10000 <= (SELECT max(time_ms) FROM c)
"""


def _ends(times: list[int], own: int, start: int, interval: int) -> list[tuple[int, int]]:
    """How a span of clicks hands on: ``(before, last)`` pairs in rising order.
    If the total was last told at a time less than ``before``, and no less than
    that of the pair ahead, the span tells it last at ``last``."""
    last, told = [0] * own, []
    for i in reversed(range(own)):
        fire = times[i] + interval
        following = bisect_right(times, fire, i)
        last[i] = fire if following >= own else last[following]
    # What was told before the span can reach no further than ``start + interval``.
    for i in range(min(own, bisect_right(times, start + interval) + 1)):
        if told and told[-1][1] == last[i]:
            told.pop()
        told.append((times[i], last[i]))
    return told


def _carried(spans: list) -> list[tuple[int, int | None, int]]:
    """For each of a user's spans ``(start, own, ends)``: its start, when the total
    was last told before it, and the clicks before it."""
    out, fire, total = [], None, 0
    for start, own, ends in sorted(spans):
        out.append((start, fire, total))
        total += own
        fire = next((last for before, last in ends if fire is None or before > fire), fire)
    return out


def _told(times: list[int], own: int, fire: int | None, total: int, interval: int) -> list[tuple[int, int]]:
    """``(fire_ms, total)`` each time that a span of clicks tells the total."""
    out, i = [], 0 if fire is None else bisect_right(times, fire)
    while i < own:
        fire = times[i] + interval
        i = bisect_right(times, fire, i)
        out.append((fire, total + i))
    return out


def periodic_pv(spark: SparkSession, base: str, interval: int = 10_000,
                key: str = "user_name") -> DataFrame:
    """Per user, a never-resetting click total emitted ``interval`` ms after
    the first click following each previous emission: ``user_name,
    fire_ms, total``.

    Each firing depends on the previous one, so no fixed window expresses it.
    A user's clicks are cut into spans of time.  Each span first tells when it
    would fire last, for every time of the last firing before it; these short
    summaries are followed through a user's spans, and then each span fires on
    its own.  So clicks are shuffled by user and span, and a user with very many
    of them is spread like any other."""
    ship_code()
    width = 360 * interval
    start = floor_to("ts_ms", width)
    # A span's last firing counts clicks of the next one, so it gets those too.
    near = F.when(F.col("ts_ms") - start < interval, F.array(start, start - width)).otherwise(F.array(start))
    spans = checkpointed(
        read_table(spark, base, "click_log").select("seq", key, "ts_ms")
        .where(F.col(key).isNotNull() & F.col("ts_ms").isNotNull())
        .withColumn("start", F.explode(near)).repartition(key, "start").distinct()
        .groupBy(key, "start").agg(F.array_sort(F.collect_list("ts_ms")).alias("times"),
                                   F.count(F.when(F.col("ts_ms") < F.col("start") + width, 1)).alias("own"))
        .where("own > 0"), "periodic-spans")

    ends = F.udf(lambda times, own, start: _ends(times, own, start, interval), "array<struct<before:long,last:long>>")
    carried = F.udf(lambda spans: _carried(spans), "array<struct<start:long,fire:long,before:long>>")
    told = F.udf(lambda times, own, fire, total: _told(times, own, fire, total, interval), "array<struct<fire_ms:long,total:long>>")
    entries = spans.select(key, F.struct("start", "own", ends("times", "own", "start").alias("ends")).alias("span")) \
        .groupBy(key).agg(F.collect_list("span").alias("spans")).select(key, F.inline(carried("spans")))
    return spans.join(entries, [key, "start"]).select(key, F.inline(told("times", "own", "fire", "before")))


PERIODIC_PV_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
                     WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT user_name, min(ts_ms) + 10000 AS fire_ms FROM c GROUP BY user_name
      UNION ALL
      SELECT f.user_name, (SELECT min(c.ts_ms) FROM c
                           WHERE c.user_name = f.user_name AND c.ts_ms > f.fire_ms) + 10000
      FROM f WHERE f.fire_ms IS NOT NULL)
SELECT f.user_name, f.fire_ms,
       (SELECT count(*) FROM c WHERE c.user_name = f.user_name AND c.ts_ms <= f.fire_ms)::BIGINT AS total
FROM f WHERE f.fire_ms IS NOT NULL
"""
