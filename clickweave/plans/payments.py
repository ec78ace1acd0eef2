"""Two-input jobs: payment reconciliation, stream joins (history, window,
interval), co-groups, purchase attribution, session summaries, behaviour
patterns over a broadcast rule stream, and user keyed processing.

Every join has an equality key.  Where that key can be hot (a user with a
large share of the clicks), a time bucket joins the key, so a hot user's
rows spread over many partitions; order ids are near-unique and need none.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import joins
from clickweave.session import ship_code
from clickweave.sources.tables import actions, app_orders, clicks, provider_notices, read_table

# --- reconciliation -----------------------------------------------------------


def payment_reconcile(spark: SparkSession, base: str, app_wait: int = 5000,
                      provider_wait: int = 0) -> DataFrame:
    """Per order: ``matched`` when the provider's earliest notice falls in
    ``[app - provider_wait, app + app_wait]`` of the app's earliest event,
    else one ``app_only`` and/or ``provider_only`` row: ``order_id,
    outcome, app_ts_ms, provider_ts_ms``."""
    app = read_table(spark, base, "app_payments").select("order_id", "ts_ms", "seq")
    prov = read_table(spark, base, "provider_payments").select("order_id", "ts_ms", "seq")
    return joins.reconcile(app, prov, app_wait, provider_wait)


PAYMENT_RECONCILE_SQL = """
WITH a AS (SELECT order_id, min(ts_ms) AS a_ts FROM app_payments WHERE ts_ms IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, min(ts_ms) AS p_ts FROM provider_payments WHERE ts_ms IS NOT NULL GROUP BY 1),
j AS (SELECT order_id, a_ts, p_ts,
             coalesce(a_ts IS NOT NULL AND p_ts IS NOT NULL AND p_ts >= a_ts AND p_ts <= a_ts + 5000,
                      false) AS m
      FROM a FULL OUTER JOIN p USING (order_id))
SELECT order_id, 'matched' AS outcome, a_ts AS app_ts_ms, p_ts AS provider_ts_ms FROM j WHERE m
UNION ALL SELECT order_id, 'app_only', a_ts, NULL FROM j WHERE NOT m AND a_ts IS NOT NULL
UNION ALL SELECT order_id, 'provider_only', NULL, p_ts FROM j WHERE NOT m AND p_ts IS NOT NULL
"""


def reconcile_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation outcomes per UTC day: ``day, outcome, orders``.  Matched
    and app-only rows are dated by the app time, provider-only rows by the
    provider time."""
    r = payment_reconcile(spark, base)
    t = F.when(F.col("outcome") == "provider_only", F.col("provider_ts_ms")) \
        .otherwise(F.col("app_ts_ms"))
    day = F.date_from_unix_date(F.floor(t / F.lit(86_400_000)).cast("int"))
    return r.groupBy(day.alias("day"), "outcome").agg(F.count(F.lit(1)).alias("orders"))


RECONCILE_DAILY_SUMMARY_SQL = "WITH r AS (" + PAYMENT_RECONCILE_SQL + """)
SELECT CAST(make_timestamp((CASE WHEN outcome = 'provider_only' THEN provider_ts_ms
                                 ELSE app_ts_ms END) * 1000) AS DATE) AS day,
       outcome, count(*)::BIGINT AS orders
FROM r GROUP BY ALL
"""


class BillCheck:
    """User keyed logic for :func:`keyed_process`: the app and provider
    rows of whole orders in, one reconciliation row per order and outcome
    out."""

    schema = "order_id string, outcome string, app_ts_ms long, provider_ts_ms long"
    order = ("ts_ms", "seq")

    def __init__(self, app_wait: int = 5000, provider_wait: int = 0):
        self.app_wait, self.provider_wait = app_wait, provider_wait

    def process(self, rows: pd.DataFrame) -> pd.DataFrame:
        timed = rows[rows["ts_ms"].notna()].sort_values(["order_id", "ts_ms", "seq"])
        firsts = timed.groupby(["order_id", "side"])["ts_ms"].first().unstack()
        idx = firsts.index
        a = firsts["app"] if "app" in firsts else pd.Series(pd.NA, index=idx, dtype="Int64")
        p = firsts["provider"] if "provider" in firsts else pd.Series(pd.NA, index=idx, dtype="Int64")
        a, p = a.astype("Int64"), p.astype("Int64")
        matched = (a.notna() & p.notna()
                   & (a - self.provider_wait <= p) & (p <= a + self.app_wait)).fillna(False)
        parts = [
            pd.DataFrame({"outcome": "matched", "app_ts_ms": a, "provider_ts_ms": p})[matched],
            pd.DataFrame({"outcome": "app_only", "app_ts_ms": a,
                          "provider_ts_ms": pd.NA})[~matched & a.notna()],
            pd.DataFrame({"outcome": "provider_only", "app_ts_ms": pd.NA,
                          "provider_ts_ms": p})[~matched & p.notna()],
        ]
        out = pd.concat(parts).rename_axis("order_id").reset_index()
        return out[["order_id", "outcome", "app_ts_ms", "provider_ts_ms"]].astype(
            {"app_ts_ms": "Int64", "provider_ts_ms": "Int64"})


def connect_keyed(inputs: dict[str, DataFrame], key: str, cols: list[str]) -> DataFrame:
    """Connect several inputs on one key as a tagged union with a ``side``
    column, the batch form of two connected keyed streams."""
    parts = [df.select(key, *cols, F.lit(tag).alias("side")) for tag, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _whole_keys(batches, key: str):
    """Regroup key-sorted Arrow batches so that no key is split: the rows
    of the last key of each batch wait for the next batch."""
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf[key].iloc[-1]
        tail = pdf[key].isna() if pd.isna(last) else pdf[key] == last
        done, carry = pdf[~tail], pdf[tail]
        if len(done):
            yield done
    if carry is not None and len(carry):
        yield carry


def keyed_process(df: DataFrame, key: str, processor, schema: str | None = None) -> DataFrame:
    """Run user keyed logic: ``processor.process(rows)`` gets a pandas frame
    holding every row of each key in it (often many keys) and returns
    output rows.

    Rows are hash-partitioned on the key and sorted by key (then by the
    processor's ``order`` columns) inside each partition, then streamed as
    Arrow batches: one vectorised call per batch rather than one Python
    call per key, and only one key's rows are held back between batches.
    A key's rows still meet in one task, so use it for keys whose groups
    are bounded (orders, sessions), never for a key that can be hot."""
    ship_code()
    order = [key, *getattr(processor, "order", ())]

    def run(batches):
        for rows in _whole_keys(batches, key):
            yield processor.process(rows)
    return df.repartition(key).sortWithinPartitions(*order).mapInPandas(
        run, schema or processor.schema)


def keyed_process_bill_check(spark: SparkSession, base: str) -> DataFrame:
    """Bill check written as user keyed logic over the connected app and
    provider streams, keyed by order: the same rows as
    :func:`payment_reconcile`."""
    app = read_table(spark, base, "app_payments")
    prov = read_table(spark, base, "provider_payments")
    both = connect_keyed({"app": app, "provider": prov}, "order_id", ["ts_ms", "seq"])
    return keyed_process(both.where(F.col("ts_ms").isNotNull()), "order_id", BillCheck())


KEYED_PROCESS_BILL_CHECK_SQL = PAYMENT_RECONCILE_SQL

# --- joins -----------------------------------------------------------------------


def history_join(spark: SparkSession, base: str) -> DataFrame:
    """Every app payment paired with every provider notice of its order,
    whatever their times: ``order_id, app_seq, provider_seq, app_ts_ms,
    provider_ts_ms, status``."""
    a = app_orders(spark, base, ["order_id", "seq", "ts_ms"]).select(
        "order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts_ms"))
    p = provider_notices(spark, base, ["seq", "order_id", "ts_ms", "status"]).select(
        "order_id", F.col("seq").alias("provider_seq"),
        F.col("ts_ms").alias("provider_ts_ms"), "status")
    return a.join(p, "order_id").select("order_id", "app_seq", "provider_seq",
                                        "app_ts_ms", "provider_ts_ms", "status")


HISTORY_JOIN_SQL = """
WITH a AS (SELECT DISTINCT order_id, seq, ts_ms FROM app_payments),
p AS (SELECT DISTINCT seq, order_id, ts_ms, status FROM provider_payments)
SELECT a.order_id, a.seq AS app_seq, p.seq AS provider_seq, a.ts_ms AS app_ts_ms,
       p.ts_ms AS provider_ts_ms, p.status
FROM a JOIN p ON a.order_id = p.order_id
"""


def window_join(spark: SparkSession, base: str, size: int = 5000) -> DataFrame:
    """Clicks and app payments of the same user in the same tumbling window:
    ``user_name, window_start_ms, click_seq, click_ts_ms, order_id,
    order_ts_ms``."""
    c = clicks(spark, base, ["seq", "user_name", "ts_ms"])
    o = app_orders(spark, base, ["order_id", "user_name", "ts_ms"])
    j = joins.window_join(c, o, "user_name", size,
                          {"seq": "click_seq", "ts_ms": "click_ts_ms"},
                          {"order_id": "order_id", "ts_ms": "order_ts_ms"})
    return j.select("user_name", "window_start_ms", "click_seq", "click_ts_ms",
                    "order_id", "order_ts_ms")


WINDOW_JOIN_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM app_payments
      WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT c.user_name, (c.ts_ms // 5000) * 5000 AS window_start_ms, c.seq AS click_seq,
       c.ts_ms AS click_ts_ms, o.order_id, o.ts_ms AS order_ts_ms
FROM c JOIN o ON c.user_name = o.user_name AND c.ts_ms // 5000 = o.ts_ms // 5000
"""


def window_cogroup(spark: SparkSession, base: str, size: int = 5000) -> DataFrame:
    """Per user and tumbling window with a row on either side, both sides'
    sorted times: ``user_name, window_start_ms, click_ts, payment_ts``."""
    c = clicks(spark, base, ["seq", "user_name", "ts_ms"])
    o = app_orders(spark, base, ["order_id", "user_name", "ts_ms"])
    return joins.window_cogroup(c, o, "user_name", size, "click_ts", "payment_ts")


WINDOW_COGROUP_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM app_payments
      WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
u AS (SELECT user_name, (ts_ms // 5000) * 5000 AS w, ts_ms, 0 AS side FROM c
      UNION ALL SELECT user_name, (ts_ms // 5000) * 5000, ts_ms, 1 FROM o)
SELECT user_name, w AS window_start_ms,
       coalesce(list(ts_ms ORDER BY ts_ms) FILTER (WHERE side = 0), []) AS click_ts,
       coalesce(list(ts_ms ORDER BY ts_ms) FILTER (WHERE side = 1), []) AS payment_ts
FROM u GROUP BY user_name, w
"""


def interval_join(spark: SparkSession, base: str, lower: int = -5000,
                  upper: int = 10_000) -> DataFrame:
    """Each app payment with the same user's clicks from ``lower`` to
    ``upper`` ms around it, both bounds inclusive: ``order_id, click_seq,
    user_name, order_ts_ms, click_ts_ms, url``."""
    o = app_orders(spark, base, ["order_id", "user_name", "ts_ms"]).where(
        F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "order_id", "user_name", F.col("ts_ms").alias("order_ts_ms"))
    c = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"]).where(
        F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull()).select(
        F.col("seq").alias("click_seq"), F.col("user_name").alias("c_user"),
        "url", F.col("ts_ms").alias("click_ts_ms"))
    j = joins.interval_join(o, c.withColumnRenamed("c_user", "user_name"), "user_name",
                            lower, upper, "order_ts_ms", "click_ts_ms")
    return j.select("order_id", "click_seq", "user_name", "order_ts_ms",
                    "click_ts_ms", "url")


INTERVAL_JOIN_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM app_payments
      WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT o.order_id, c.seq AS click_seq, o.user_name, o.ts_ms AS order_ts_ms,
       c.ts_ms AS click_ts_ms, c.url
FROM o JOIN c ON o.user_name = c.user_name
 AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def purchase_click_attribution(spark: SparkSession, base: str,
                               lookback: int = 1_800_000) -> DataFrame:
    """Each app payment with the user's last click at or before it within
    ``lookback`` ms (ties to the greater seq) and the number of clicks in
    that span: ``order_id, user_name, order_ts_ms, last_click_seq,
    last_url, clicks_before``."""
    o = app_orders(spark, base, ["order_id", "user_name", "ts_ms"])
    c = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"])
    return joins.attribute_orders(o, c, lookback)


PURCHASE_CLICK_ATTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM app_payments
      WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
j AS (SELECT o.order_id, o.user_name, o.ts_ms AS order_ts_ms, c.seq, c.url, c.ts_ms AS t
      FROM o LEFT JOIN c ON o.user_name = c.user_name
       AND c.ts_ms BETWEEN o.ts_ms - 1800000 AND o.ts_ms)
SELECT order_id, user_name, order_ts_ms,
       arg_max_null(seq, (t, seq)) AS last_click_seq, arg_max_null(url, (t, seq)) AS last_url,
       count(seq)::BIGINT AS clicks_before
FROM j GROUP BY order_id, user_name, order_ts_ms
"""


def session_summary(spark: SparkSession, base: str, gap: int = 1_800_000) -> DataFrame:
    """Per user session (a new one after more than ``gap`` ms): ``user_name,
    session_start_ms, session_end_ms, clicks, distinct_urls, orders``."""
    c = read_table(spark, base, "click_log").select("seq", "user_name", "url", "ts_ms")
    return joins.session_summary(c, read_table(spark, base, "app_payments"), gap)


SESSION_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p),
g AS (SELECT user_name, min(ts_ms) AS session_start_ms, max(ts_ms) + 1800000 AS session_end_ms,
             count(*)::BIGINT AS clicks, count(DISTINCT url)::BIGINT AS distinct_urls
      FROM s GROUP BY user_name, sid),
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM app_payments
      WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT g.user_name, g.session_start_ms, g.session_end_ms, g.clicks, g.distinct_urls,
       count(o.order_id)::BIGINT AS orders
FROM g LEFT JOIN o ON g.user_name = o.user_name
 AND o.ts_ms >= g.session_start_ms AND o.ts_ms < g.session_end_ms
GROUP BY ALL
"""

# --- behaviour patterns -----------------------------------------------------------------


def behavior_pattern_match(spark: SparkSession, base: str) -> DataFrame:
    """Users whose previous and current action equal the rule in force (the
    latest rule that arrived before the action): ``user_name, seq, action1,
    action2``."""
    a = actions(spark, base, ["seq", "user_name", "action"])
    rules = read_table(spark, base, "action_rules")
    return joins.pattern_match(a, rules)


BEHAVIOR_PATTERN_MATCH_SQL = """
WITH a AS (SELECT DISTINCT seq, user_name, action FROM action_log WHERE user_name IS NOT NULL),
p AS (SELECT seq, user_name, action, lag(action) OVER (PARTITION BY user_name ORDER BY seq) AS prev
      FROM a),
r AS (SELECT rule_seq, action1, action2, lead(rule_seq) OVER (ORDER BY rule_seq) AS nxt
      FROM action_rules)
SELECT p.user_name, p.seq, r.action1, r.action2
FROM p JOIN r ON p.seq > r.rule_seq AND (r.nxt IS NULL OR p.seq <= r.nxt)
WHERE p.prev = r.action1 AND p.action = r.action2
"""
