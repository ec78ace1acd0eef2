"""What users do over a visit and over days: purchase funnel, page flow, searches,
retention, and the orders whose payment needs a look."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.text import trim_controls
from clickweave.operators.joins import orders_in_sessions
from clickweave.operators.scan import block_of, keyed_previous, previous_value
from clickweave.operators.windows import in_sessions, session_spans
from clickweave.session import fresh_path, use_utc
from clickweave.sources.tables import clicks, provider_notices, read_table

DAY_MS = 86_400_000


def _day(ts: str):
    return F.date_from_unix_date(F.floor(F.col(ts) / DAY_MS).cast("int"))


def purchase_funnel(spark: SparkSession, base: str, gap: int = 1_800_000) -> DataFrame:
    """Per UTC day, the user sessions that start on it and how many of them see a
    product, then the cart, then pay: ``day, sessions, product, cart, paid``.

    Each step is an aggregate per session, so a session of very many clicks is
    combined before it is shuffled."""
    session = ["user_name", "session_start_ms"]
    c = read_table(spark, base, "click_log").select("user_name", "ts_ms", "url")
    spans = session_spans(c, "user_name", gap)
    # Only times count here, so equal clicks are one.
    kinds = c.select("user_name", "ts_ms", F.when(F.col("url") == "/cart", True).when(F.col("url").startswith("/prod?"), False).alias("cart"))
    s = in_sessions(kinds.where("cart is not null"), spans, "user_name", gap)
    products = s.where("not cart").groupBy(*session).agg(F.min("ts_ms").alias("product_ms"))
    carts = s.where("cart").join(products, session).where("ts_ms >= product_ms").groupBy(*session).agg(F.min("ts_ms").alias("cart_ms"))
    seen = spans.select(*session).distinct().join(products, session, "left")
    orders = orders_in_sessions(spans, read_table(spark, base, "app_payments"), gap) \
        .groupBy(*session).agg(F.max("order_ts_ms").alias("order_ms"))
    steps = seen.join(carts, session, "left").join(orders, session, "left")
    return steps.groupBy(_day("session_start_ms").alias("day")).agg(
        F.count("*").alias("sessions"), F.count("product_ms").alias("product"), F.count("cart_ms").alias("cart"),
        F.count(F.when(F.col("order_ms") >= F.col("cart_ms"), 1)).alias("paid"))


_SESSIONS_SQL = """
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
"""

PURCHASE_FUNNEL_SQL = "WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log " \
    "WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL)," + _SESSIONS_SQL + """,
o AS (SELECT DISTINCT order_id, user_name, ts_ms FROM app_payments WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
a AS (SELECT user_name, sid, min(ts_ms) AS t0, max(ts_ms) + 1800000 AS t1,
             min(ts_ms) FILTER (WHERE starts_with(url, '/prod?')) AS product FROM s GROUP BY ALL),
b AS (SELECT a.*, (SELECT min(s.ts_ms) FROM s WHERE s.user_name = a.user_name AND s.sid = a.sid
                   AND s.url = '/cart' AND s.ts_ms >= a.product) AS cart FROM a),
d AS (SELECT b.*, (SELECT max(o.ts_ms) FROM o WHERE o.user_name = b.user_name AND o.ts_ms >= b.t0 AND o.ts_ms < b.t1) AS paid FROM b)
SELECT make_timestamp(t0 * 1000)::DATE AS day, count(*)::BIGINT AS sessions, count(product)::BIGINT AS product,
       count(cart)::BIGINT AS cart, count(*) FILTER (WHERE paid >= cart)::BIGINT AS paid FROM d GROUP BY 1
"""


def page_transitions(spark: SparkSession, base: str, gap: int = 1_800_000) -> DataFrame:
    """How often users go from one page to the next within a session:
    ``from_page, to_page, moves, users``.  A session enters from a null page and
    leaves to one.  A page is a url without its query."""
    c = read_table(spark, base, "click_log").where("user_name is not null and url is not null and ts_ms is not null") \
        .select("seq", "user_name", "ts_ms", F.substring_index("url", "?", 1).alias("page"))
    before, nowhere = previous_value("before"), F.lit(None).cast("string")
    move = lambda start, end: F.struct(start.alias("from_page"), end.alias("to_page"))
    entry, follows = move(nowhere, F.col("page")), F.col("ts_ms") - before["ts_ms"] <= gap
    # The first click after a pause also ends the session before it.
    moves = F.when(follows, F.array(move(before["page"], F.col("page")))).when(before.isNull(), F.array(entry)) \
        .otherwise(F.array(move(before["page"], nowhere), entry))
    steps = keyed_previous(c.distinct(), ["user_name"], ["ts_ms", "seq"], block_of(c, "ts_ms"), F.struct("ts_ms", "page"), 1, "before") \
        .select("user_name", F.inline(moves))
    exits = c.groupBy("user_name").agg(F.max(F.struct("ts_ms", "seq", "page")).alias("last")) \
        .select("user_name", F.col("last.page").alias("from_page"), nowhere.alias("to_page"))
    return steps.unionByName(exits).groupBy("from_page", "to_page", "user_name").agg(F.count("*").alias("n")) \
        .groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("users"))


PAGE_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms, split_part(url, '?', 1) AS page FROM click_log
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),""" + _SESSIONS_SQL + """,
m AS (SELECT user_name, lag(page) OVER w AS from_page, page AS to_page FROM s WINDOW w AS (PARTITION BY user_name, sid ORDER BY ts_ms, seq)
      UNION ALL SELECT user_name, arg_max(page, (ts_ms, seq)), NULL FROM s GROUP BY user_name, sid)
SELECT from_page, to_page, count(*)::BIGINT AS moves, count(DISTINCT user_name)::BIGINT AS users FROM m GROUP BY ALL
"""


def search_term(url: str) -> Column:
    """What a search url asks for: its first parameter ``q``, decoded; null for
    other urls.  What isn't well-formed UTF-8 in percent escapes stays as written."""
    query = F.when(F.col(url).startswith("/search?"), F.substring(F.col(url), F.lit(len("/search?") + 1), F.length(url)))
    given = F.try_element_at(F.filter(F.split(query, "&"), lambda p: p.startswith("q=")), F.lit(1))
    written = F.substring(given, F.lit(3), F.length(given))
    decoded = F.when(~written.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(written))
    # The decoder puts U+FFFD for bytes that aren't UTF-8.
    marks = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    valid = marks(decoded, "\uFFFD") == marks(written, "\uFFFD|(?i:%EF%BF%BD)")
    return F.when(valid, decoded).otherwise(written)


def search_term_report(spark: SparkSession, base: str, within: int = 1_800_000) -> DataFrame:
    """What users search for: ``term, searches, users, followed``.  A search is
    followed if its user's next click is on a product, at most ``within`` ms later."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"]) \
        .where("user_name is not null and url is not null and ts_ms is not null") \
        .select("seq", "user_name", "ts_ms", F.col("url").startswith("/prod?").alias("product"), search_term("url").alias("term"))
    before = previous_value("before")
    steps = keyed_previous(c, ["user_name"], ["ts_ms", "seq"], block_of(c, "ts_ms"), F.struct("term", "ts_ms"), 1, "before")
    follows = F.col("product") & (F.col("ts_ms") - before["ts_ms"] <= within)
    row = lambda term, search: F.struct(term.alias("term"), F.lit(search).alias("search"))
    # A click may be a search, and a product view that follows one.
    found = steps.select("user_name", F.inline(F.array(row(F.col("term"), 1), row(F.when(follows, before["term"]), 0)))).where("term <> ''")
    return found.groupBy("term", "user_name").agg(F.sum("search").alias("searches"), F.count(F.when(F.col("search") == 0, 1)).alias("followed")) \
        .groupBy("term").agg(F.sum("searches").alias("searches"), F.count("*").alias("users"), F.sum("followed").alias("followed"))


SEARCH_TERM_REPORT_SQL = r"""
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
n AS (SELECT *, lead(url) OVER w AS next_url, lead(ts_ms) OVER w AS next_ms FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
q AS (SELECT *, list_filter(string_split(substr(url, 9), '&'), lambda p: starts_with(p, 'q='))[1][3:] AS written
      FROM n WHERE starts_with(url, '/search?')),
t AS (SELECT *, CASE WHEN regexp_matches(written, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') THEN written
                     ELSE url_decode(replace(written, '+', ' ')) END AS term FROM q)
SELECT term, count(*)::BIGINT AS searches, count(DISTINCT user_name)::BIGINT AS users,
       count(*) FILTER (WHERE starts_with(next_url, '/prod?') AND next_ms - ts_ms <= 1800000)::BIGINT AS followed
FROM t WHERE term <> '' GROUP BY term
"""


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen on a day, how many click on each later one:
    ``cohort_day, day_offset, active_users, cohort_users, retention``.

    A user is one row with the days of its clicks, so each click is shuffled once
    at most."""
    days = clicks(spark, base, ["seq", "user_name", "ts_ms"]).where("user_name is not null and ts_ms is not null") \
        .groupBy("user_name").agg(F.collect_set(_day("ts_ms")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")) \
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).agg(F.count("*").alias("active_users"))
    # All users of a cohort are active on its day, and most on that one.
    everyone = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", everyone).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


USER_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT user_name, make_timestamp(ts_ms * 1000)::DATE AS day FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT user_name, min(day) AS cohort_day FROM c GROUP BY 1),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*)::BIGINT AS active_users,
       max(cohort_users)::BIGINT AS cohort_users, count(*) / max(cohort_users) AS retention
FROM c JOIN f USING (user_name) JOIN n USING (cohort_day) GROUP BY 1, 2
"""


def payment_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose payment needs a look: ``order_id, issue, notices,
    successes``.  An app order may have no notice (``no_notice``) or no successful
    one (``not_successful``); a paid order may be unknown to the app
    (``unknown_order``) or be paid more than once (``paid_twice``)."""
    success = F.lower(trim_controls("status")) == "success"
    notices = provider_notices(spark, base, ["seq", "order_id", "status"]).select(
        "order_id", F.lit(0).alias("known"), F.lit(1).cast("long").alias("notices"), success.cast("long").alias("successes"))
    orders = read_table(spark, base, "app_payments").select(
        "order_id", F.lit(1).alias("known"), *[F.lit(0).cast("long").alias(c) for c in ("notices", "successes")])
    found = notices.unionByName(orders).groupBy("order_id").agg(
        F.max("known").alias("known"), F.sum("notices").alias("notices"), F.coalesce(F.sum("successes"), F.lit(0)).alias("successes"))
    known, n, paid = F.col("known") == 1, F.col("notices"), F.col("successes")
    issues = F.array_compact(F.array(*[F.when(c, name) for name, c in (
        ("no_notice", known & (n == 0)), ("not_successful", known & (n > 0) & (paid == 0)),
        ("unknown_order", ~known & (paid > 0)), ("paid_twice", paid > 1))]))
    return found.select("order_id", F.explode(issues).alias("issue"), "notices", "successes")


PAYMENT_EXCEPTIONS_SQL = r"""
WITH n AS (SELECT order_id, count(*) AS notices,
                  count(*) FILTER (WHERE lower(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'success') AS successes
           FROM (SELECT DISTINCT seq, order_id, status FROM provider_payments) GROUP BY 1),
a AS (SELECT DISTINCT order_id, true AS known FROM app_payments),
j AS (SELECT order_id, coalesce(known, false) AS known, coalesce(notices, 0)::BIGINT AS notices, coalesce(successes, 0)::BIGINT AS successes
      FROM a FULL JOIN n USING (order_id))
SELECT order_id, 'no_notice' AS issue, notices, successes FROM j WHERE known AND notices = 0
UNION ALL SELECT order_id, 'not_successful', notices, successes FROM j WHERE known AND notices > 0 AND successes = 0
UNION ALL SELECT order_id, 'unknown_order', notices, successes FROM j WHERE NOT known AND successes > 0
UNION ALL SELECT order_id, 'paid_twice', notices, successes FROM j WHERE successes > 1
"""


class DailyUrlTraffic:
    """Views per url and day in a table that takes clicks as they arrive.

    The table is partitioned by the day of the clicks and the day on which they
    arrived.  So the clicks that arrived on a day replace their own part of the
    days they belong to and leave everything else as it is, however often and in
    whatever order they are applied."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def apply(self, arrived: DataFrame) -> None:
        """Count ``arrived`` (``seq, url, ts_ms, ingest_ts``), which holds all
        clicks of the arrival days in it."""
        arrived.where("url is not null and ts_ms is not null").select("seq", "url", "ts_ms", "ingest_ts").distinct() \
            .groupBy(_day("ts_ms").alias("day"), "url", F.to_date("ingest_ts").alias("arrival_day")).agg(F.count("*").alias("views")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "arrival_day").parquet(self.folder)

    def read(self) -> DataFrame:
        """``day, url, views, late_views, last_change``; late are views that
        arrived on a later day."""
        parts = self.spark.read.schema("url string, views long, day date, arrival_day date").parquet(self.folder)
        late = F.when(F.col("arrival_day") > F.col("day"), F.col("views")).otherwise(0)
        return parts.groupBy("day", "url").agg(F.sum("views").alias("views"), F.sum(late).alias("late_views"),
                                               F.max("arrival_day").alias("last_change"))


def daily_url_backfill(spark: SparkSession, base: str, folder: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Bring the table of daily url views in ``folder`` up to date with the clicks
    that arrived on ``days`` (all by default), one day after the other."""
    use_utc(spark)
    table = DailyUrlTraffic(spark, folder or fresh_path(spark, "daily-urls"))
    c = read_table(spark, base, "click_log")
    if days is None:
        days = [str(r[0]) for r in c.select(F.to_date("ingest_ts").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        start = F.lit(day).cast("timestamp")
        table.apply(c.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + F.expr("INTERVAL 1 DAY"))))
    return table.read()


DAILY_URL_BACKFILL_SQL = """
WITH c AS (SELECT DISTINCT seq, url, make_timestamp(ts_ms * 1000)::DATE AS day, ingest_ts::DATE AS arrived FROM click_log
           WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT day, url, count(*)::BIGINT AS views, count(*) FILTER (WHERE arrived > day)::BIGINT AS late_views, max(arrived) AS last_change
FROM c GROUP BY ALL
"""
