"""Two-input operators: window, interval and history joins, co-groups,
payment reconciliation, pattern matching, purchase attribution and
session summaries.

Every join has an equality key.  Where the key alone could be hot (a user
holding a large share of the clicks), a time bucket is added to the key so
that a hot user's rows spread over many join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import floor_div, floor_to
from clickweave.operators.scan import (DEFAULT_ROWS_PER_BLOCK, block_of,
                                       keyed_prefix, keyed_previous,
                                       previous_value)
from clickweave.operators.sizing import broadcast_if_small
from clickweave.operators.windows import in_sessions, session_spans


def window_join(left: DataFrame, right: DataFrame, key: str, size: int,
                left_cols: dict[str, str], right_cols: dict[str, str],
                ts: str = "ts_ms") -> DataFrame:
    """Inner join of rows with equal ``key`` in the same tumbling window.

    ``left_cols``/``right_cols`` map source columns to output names.  The
    join key is ``(key, window_start_ms)``, so a hot key is split by time."""
    def side(df, cols):
        return df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
            F.col(key), floor_to(ts, size).alias("window_start_ms"),
            *[F.col(c).alias(a) for c, a in cols.items()])
    return side(left, left_cols).join(side(right, right_cols),
                                      [key, "window_start_ms"], "inner")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, size: int,
                   left_name: str, right_name: str, ts: str = "ts_ms") -> DataFrame:
    """One row per key and tumbling window with either side present, holding
    each side's sorted times (an empty list for a missing side).  A tagged
    union grouped once, so both sides share one shuffle."""
    def side(df, tag):
        return df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
            key, floor_to(ts, size).alias("window_start_ms"),
            F.lit(tag).alias("__side"), F.col(ts).alias("__t"))
    both = side(left, 0).unionByName(side(right, 1))
    return both.groupBy(key, "window_start_ms").agg(
        F.sort_array(F.collect_list(F.when(F.col("__side") == 0, F.col("__t")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("__side") == 1, F.col("__t")))).alias(right_name))


def interval_join(probe: DataFrame, build: DataFrame, key: str, lower: int,
                  upper: int, probe_ts: str, build_ts: str,
                  bucket_ms: int | None = None) -> DataFrame:
    """Pairs with equal ``key`` and ``probe_ts + lower <= build_ts <=
    probe_ts + upper`` (both bounds inclusive).

    ``build`` rows fall into time buckets of ``bucket_ms``; each ``probe``
    row is copied to the few buckets its interval touches, and the join
    runs on ``(key, bucket)`` with the range as a residual filter.  No key
    is ever joined against all rows of the other side."""
    width = bucket_ms or max(1, upper - lower)
    b = build.withColumnRenamed(key, "__bk").withColumn("__bucket", floor_div(build_ts, width))
    lo = floor_div(F.col(probe_ts) + F.lit(lower), width)
    hi = floor_div(F.col(probe_ts) + F.lit(upper), width)
    p = probe.withColumn("__pb", F.explode(F.sequence(lo, hi)))
    cond = [p[key] == b["__bk"], p["__pb"] == b["__bucket"],
            b[build_ts] >= p[probe_ts] + F.lit(lower),
            b[build_ts] <= p[probe_ts] + F.lit(upper)]
    return p.join(b, cond, "inner").drop("__bk", "__bucket", "__pb")


def reconcile(app: DataFrame, provider: DataFrame, app_wait: int = 5000,
              provider_wait: int = 0, key: str = "order_id") -> DataFrame:
    """Match app payments with provider notices per order.

    Per order and side the earliest row counts (least time, then least
    seq).  Both sides present and ``app - provider_wait <= provider <= app
    + app_wait`` gives ``matched``; otherwise each present side gives
    ``app_only`` or ``provider_only``.  Both sides are aggregated by order
    first, so the full outer join runs on co-partitioned inputs."""
    def first(df, name):
        return df.where(F.col("ts_ms").isNotNull()).groupBy(key).agg(
            F.min(F.struct("ts_ms", "seq"))["ts_ms"].alias(name))
    a, p = first(app, "app_ts_ms"), first(provider, "provider_ts_ms")
    j = a.join(p, key, "full_outer")
    at, pt = F.col("app_ts_ms"), F.col("provider_ts_ms")
    matched = at.isNotNull() & pt.isNotNull() & \
        (pt >= at - F.lit(provider_wait)) & (pt <= at + F.lit(app_wait))
    null = F.lit(None).cast("long")
    rows = F.when(matched, F.array(F.struct(
        F.lit("matched").alias("outcome"), at.alias("a"), pt.alias("p")))
    ).otherwise(F.filter(F.array(
        F.when(at.isNotNull(), F.struct(F.lit("app_only").alias("outcome"),
                                        at.alias("a"), null.alias("p"))),
        F.when(pt.isNotNull(), F.struct(F.lit("provider_only").alias("outcome"),
                                        null.alias("a"), pt.alias("p")))),
        lambda x: x.isNotNull()))
    return j.select(key, F.inline(rows)).select(
        key, "outcome", F.col("a").alias("app_ts_ms"), F.col("p").alias("provider_ts_ms"))


def pattern_match(actions: DataFrame, rules: DataFrame, key: str = "user_name",
                  order: str = "seq", action: str = "action",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Rows whose key's previous action and own action equal the rule in
    force: the rule with the greatest ``rule_seq`` below the row's ``order``.

    The previous action comes from a blockwise scan; the rules table gets a
    validity range ``(rule_seq, next rule_seq)`` and, when it is proven
    small, is broadcast to every task."""
    acts = actions.where(F.col(key).isNotNull())
    block = block_of(acts, order, rows_per_block)
    prev = keyed_previous(acts, [key], [order], block, F.col(action), 1, "__p") \
        .withColumn("__prev_action", previous_value("__p")).drop("__p")
    return match_rules(prev, rules, key, order, action, "__prev_action")


def match_rules(pairs: DataFrame, rules: DataFrame, key: str = "user_name",
                order: str = "seq", action: str = "action",
                prev: str = "prev_action") -> DataFrame:
    """Rows of ``pairs`` (an action with its key's previous action) that
    equal the rule in force at their ``order``: ``key, order, action1,
    action2``.  A rule is in force from its ``rule_seq`` to the next one;
    the rules get that range and, when proven small, are broadcast."""
    ranged = rules.withColumn("__next", F.lead("rule_seq").over(Window.orderBy("rule_seq")))
    r = broadcast_if_small(ranged)
    cond = [pairs[prev] == r["action1"], pairs[action] == r["action2"],
            pairs[order] > r["rule_seq"],
            r["__next"].isNull() | (pairs[order] <= r["__next"])]
    return pairs.join(r, cond, "inner").select(key, order, "action1", "action2")


def _timeline(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Union of events (kind 0) and probes (kind 1) on one time axis; at
    equal times events sort first, so a probe sees events at its own time."""
    return events.withColumn("__kind", F.lit(0)).unionByName(
        probes.withColumn("__kind", F.lit(1)), allowMissingColumns=True)


def attribute_orders(orders: DataFrame, clicks: DataFrame, lookback: int,
                     key: str = "user_name",
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """For each order: the key's last click at or before it (ties to the
    greater seq) and the number of clicks in ``[order - lookback, order]``.

    Both come from one time-ordered scan of clicks and order probes: the
    running click count at the order minus that just before the window
    start, and the running arg-max click.  Output ``order_id, key,
    order_ts_ms, last_click_seq, last_url, clicks_before``."""
    c = clicks.where(F.col(key).isNotNull() & F.col("ts_ms").isNotNull()).select(
        key, F.col("ts_ms").alias("__t"), F.col("seq").alias("__tie"),
        F.col("url").alias("__url"))
    o = orders.where(F.col(key).isNotNull() & F.col("ts_ms").isNotNull()).select(
        key, "order_id", F.col("ts_ms").alias("order_ts_ms"))
    hi = o.select(key, "order_id", F.col("order_ts_ms").alias("__t"),
                  F.lit(1).alias("__hi"))
    lo = o.select(key, "order_id", (F.col("order_ts_ms") - F.lit(lookback + 1)).alias("__t"),
                  F.lit(0).alias("__hi"))
    line = _timeline(c, hi.unionByName(lo))
    block = block_of(line, "__t", rows_per_block)
    is_click = F.col("__kind") == 0
    scanned = keyed_prefix(line, [key], ["__t", "__kind", "__tie"], block, {
        "__n": (F.when(is_click, F.lit(1)).otherwise(F.lit(0)).cast("long"), "sum"),
        "__last": (F.when(is_click, F.struct(F.col("__t"), F.col("__tie"), F.col("__url"))), "max"),
    })
    at = scanned.where(F.col("__kind") == 1).groupBy("order_id").agg(
        F.max(F.when(F.col("__hi") == 1, F.col("__n"))).alias("__n_hi"),
        F.max(F.when(F.col("__hi") == 0, F.col("__n"))).alias("__n_lo"),
        F.max(F.when(F.col("__hi") == 1, F.col("__last"))).alias("__last"))
    n = F.coalesce("__n_hi", F.lit(0)) - F.coalesce("__n_lo", F.lit(0))
    found = n > 0
    return o.join(at, "order_id", "left").select(
        "order_id", key, "order_ts_ms",
        F.when(found, F.col("__last.__tie")).alias("last_click_seq"),
        F.when(found, F.col("__last.__url")).alias("last_url"),
        n.cast("long").alias("clicks_before"))


def orders_in_sessions(spans: DataFrame, orders: DataFrame, gap: int, key: str = "user_name") -> DataFrame:
    """The orders that lie in a session of ``spans``, as
    :func:`~clickweave.operators.windows.session_spans` gives them: ``key,
    order_id, order_ts_ms, session_start_ms``.

    An order belongs to the session of the key's latest click at or before
    it when it lies less than ``gap`` after that click.  That click is in the
    order's own span of time or in the one before."""
    width = max(1, gap)
    o = orders.where(F.col(key).isNotNull() & F.col("ts_ms").isNotNull()).select(
        key, "order_id", F.col("ts_ms").alias("order_ts_ms"), floor_to("ts_ms", width).alias("own_ms"))
    near = o.withColumn("span_ms", F.explode(F.array("own_ms", F.col("own_ms") - width)))
    t = F.col("order_ts_ms")
    # Where both spans hold such a click, they are of one session.
    return near.join(spans, [key, "span_ms"]).where((t >= F.col("first_ms")) & (t < F.col("last_ms") + gap)) \
        .select(key, "order_id", "order_ts_ms", "session_start_ms").distinct()


def session_summary(clicks: DataFrame, orders: DataFrame, gap: int,
                    key: str = "user_name",
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per session of clicks (a new one after more than ``gap`` ms): start,
    end (last click + gap), clicks, distinct urls and orders inside it.
    ``clicks`` and ``orders`` may hold copies of a row."""
    spans = session_spans(clicks, key, gap, rows_per_block=rows_per_block)
    sessions = in_sessions(clicks, spans, key, gap).groupBy(key, "session_start_ms").agg(
        (F.max("ts_ms") + F.lit(gap)).alias("session_end_ms"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("distinct_urls"))
    owned = orders_in_sessions(spans, orders, gap, key) \
        .groupBy(key, "session_start_ms").agg(F.count(F.lit(1)).alias("orders"))
    out = sessions.join(owned, [key, "session_start_ms"], "left")
    return out.select(key, "session_start_ms", "session_end_ms", "clicks",
                      "distinct_urls", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
