"""Event-time window aggregations on epoch-millisecond columns.

Windows are ``[start, end)`` aligned to epoch 0, and a window with no row
emits nothing.  Tumbling and sliding windows are integer arithmetic on the
time column (a sliding row is exploded into each of its windows), so the
grouping key is ``(key, window_start_ms)`` and the aggregate combines on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import cumulate_ends, floor_to, sliding_starts
from clickweave.operators.scan import (DEFAULT_ROWS_PER_BLOCK, block_of,
                                       keyed_prefix, keyed_previous,
                                       previous_value)


def with_window(df: DataFrame, size: int, slide: int | None = None,
                ts: str = "ts_ms") -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms``: one row per window that
    contains the row's time (one for tumbling, ``size/slide`` for sliding).
    Rows with a null time are dropped."""
    timed = df.where(F.col(ts).isNotNull())
    if slide is None or slide == size:
        start = floor_to(ts, size)
        out = timed.withColumn("window_start_ms", start)
    else:
        out = timed.withColumn("window_start_ms",
                               F.explode(sliding_starts(ts, size, slide)))
    return out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size))


def window_count(df: DataFrame, key: str | None, size: int,
                 slide: int | None = None, ts: str = "ts_ms",
                 name: str = "cnt") -> DataFrame:
    """Rows per key and window: ``key, window_start_ms, window_end_ms, cnt``.
    With ``key=None`` the count is over all traffic."""
    keys = [key] if key else []
    return with_window(df, size, slide, ts) \
        .groupBy(*keys, "window_start_ms", "window_end_ms") \
        .agg(F.count(F.lit(1)).alias(name))


def window_avg(df: DataFrame, key: str, size: int, value: str = "ts_ms",
               name: str = "avg_ts") -> DataFrame:
    """floor(sum / count) of ``value`` per key and tumbling window; the sum is
    a ``decimal(38,0)`` so it never overflows."""
    total = F.sum(F.col(value).cast("decimal(38,0)"))
    return with_window(df, size, None, value) \
        .groupBy(key, "window_start_ms", "window_end_ms") \
        .agg(F.floor(total / F.count(F.lit(1))).cast("long").alias(name))


def window_pv_uv(df: DataFrame, size: int, slide: int | None = None,
                 user: str = "user_name", ts: str = "ts_ms") -> DataFrame:
    """Page views (all rows) and distinct non-null users per window.

    ``count(distinct)`` is planned as a two-level aggregate: (window, user)
    first, combined on the map side, then per window, so no task ever
    holds a window's raw rows.  Sliding windows that are whole numbers of slides
    are counted from the slides, without a copy of each row per window."""
    if slide is not None and slide != size and size % slide == 0:
        return _sliding_pv_uv(df, size, slide, user, ts)
    return with_window(df, size, slide, ts) \
        .groupBy("window_start_ms", "window_end_ms") \
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(user).alias("uv"))


def _sliding_pv_uv(df: DataFrame, size: int, slide: int, user: str, ts: str) -> DataFrame:
    """A row is the first of its user in those of its windows that start after
    the user's row before it.  Users are followed through stretches of time, which
    also get the rows of the window length ahead of them."""
    windows, stretch = size // slide, 360 * size
    own = floor_to("at", stretch)
    reached = F.when(F.col("at") + size >= own + stretch, F.array(own, own + stretch)).otherwise(F.array(own))
    rows = df.where(F.col(ts).isNotNull()).select(F.col(user).alias("user"), floor_to(ts, slide).alias("at")) \
        .withColumn("stretch", F.explode(reached))
    back = F.col("at") - F.lag("at").over(Window.partitionBy("user", "stretch").orderBy("at"))
    first_in = F.when(F.col("user").isNull(), 0).otherwise(F.least(F.coalesce(back, F.lit(size)), F.lit(size)) / slide)
    counts = rows.withColumn("first_in", first_in.cast("int")).where(F.col("stretch") == own) \
        .groupBy("at", "first_in").agg(F.count(F.lit(1)).alias("n"))
    start = F.col("at") - F.col("i") * slide
    return counts.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(windows - 1)))) \
        .groupBy(start.alias("window_start_ms"), (start + size).alias("window_end_ms")) \
        .agg(F.sum("n").alias("pv"), F.sum(F.when(F.col("first_in") > F.col("i"), F.col("n")).otherwise(0)).alias("uv"))


def with_cumulating_window(df: DataFrame, step: int, size: int, ts: str = "ts_ms") -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms``: one row per cumulating
    window ``[s, s + k*step)`` of the ``size`` window that contains the row's
    time.  Rows with a null time are dropped."""
    return (df.where(F.col(ts).isNotNull()).withColumn("window_start_ms", floor_to(ts, size))
            .withColumn("window_end_ms", F.explode(cumulate_ends(ts, step, size))))


def cumulate_count(df: DataFrame, key: str, step: int, size: int,
                   ts: str = "ts_ms") -> DataFrame:
    """Cumulating windows ``[s, s + k*step)`` of each ``size`` window: count
    per key over each prefix of the window that holds at least one row."""
    return (with_cumulating_window(df, step, size, ts)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("cnt")))


def sessionize(df: DataFrame, key: str, gap: int, ts: str = "ts_ms",
               order: str = "seq",
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, last: str | None = None) -> DataFrame:
    """Add ``session_start_ms``: the start of the row's session of its key.

    A new session starts where a row's time exceeds the previous row's time
    (by time, then ``order``) by more than ``gap``.  Rows that stand for a span
    of time end at ``last``.  The previous time and
    the running session number come from blockwise scans over time, so a
    key with very many rows is still spread over many tasks."""
    timed = df.where(F.col(ts).isNotNull())
    block = block_of(timed, ts, rows_per_block)
    prev = keyed_previous(timed, [key], [ts, order], block, F.col(last or ts), 1, "__p")
    starts = prev.withColumn(
        "__new", F.when(F.col(ts) - previous_value("__p") <= F.lit(gap), 0).otherwise(1))
    start_val = F.when(F.col("__new") == 1, F.col(ts))
    out = keyed_prefix(starts, [key], [ts, order], block,
                       {"session_start_ms": (start_val, "max")})
    return out.drop("__p", "__new")


def session_spans(df: DataFrame, key: str, gap: int, ts: str = "ts_ms",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The sessions of ``df``, cut into spans of ``gap`` ms: ``key, span_ms,
    first_ms, last_ms, session_start_ms``.

    Rows of one span are never more than ``gap`` apart, so they are of one
    session.  Sessions are thus found from one row per key and span, and rows get
    theirs by :func:`in_sessions`.  Repeated rows change nothing.  Rows without a
    key or time are in no session."""
    spans = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()) \
        .groupBy(key, floor_to(ts, max(1, gap)).alias("span_ms")).agg(F.min(ts).alias("first_ms"), F.max(ts).alias("last_ms"))
    return sessionize(spans, key, gap, "first_ms", "span_ms", rows_per_block, last="last_ms")


def in_sessions(df: DataFrame, spans: DataFrame, key: str, gap: int, ts: str = "ts_ms") -> DataFrame:
    """The distinct rows of ``df`` with the ``session_start_ms`` that
    :func:`session_spans` found for them.

    Rows meet their span and their copies in one shuffle, by key and span."""
    found = spans.select(key, "span_ms", "session_start_ms")
    return df.withColumn("span_ms", floor_to(ts, max(1, gap))).join(found, [key, "span_ms"]).distinct().drop("span_ms")


def session_count(df: DataFrame, key: str, gap: int, ts: str = "ts_ms",
                  order: str = "seq",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Sessions per key: ``key, session_start_ms, session_end_ms`` (last time
    + gap) and ``cnt``."""
    s = sessionize(df, key, gap, ts, order, rows_per_block)
    return s.groupBy(key, "session_start_ms").agg(
        (F.max(ts) + F.lit(gap)).alias("session_end_ms"),
        F.count(F.lit(1)).alias("cnt"))
