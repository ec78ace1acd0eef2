"""Keyed running values and state snapshots over the click feed in arrival
order, word counts, and the SQL whole-table rankings.

Running values are prefix scans over ``seq`` (see
:mod:`clickweave.operators.scan`): a hot user or the global order is cut
into blocks, so no task holds more than one block of one key.  Final
per-key states are aggregates combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import floor_to
from clickweave.operators import aggregates, ranking
from clickweave.operators.scan import block_of, keyed_previous, previous_value
from clickweave.sources.tables import clicks, read_table


def _named_clicks(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return clicks(spark, base, ["seq", "user_name", *cols]).where(
        F.col("user_name").isNotNull())


# --- words ---------------------------------------------------------------------

def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word over all text lines: ``word, cnt``.
    Lines split at single spaces, Java style, and words compare exactly."""
    return aggregates.word_count(read_table(spark, base, "word_lines"))


_WORDS_SQL = """
t AS (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END AS words
      FROM word_lines),
occ AS (SELECT line_id, i AS pos, words[i] AS word FROM t, range(1, len(words) + 1) AS r(i))
"""

BATCH_WORD_COUNT_SQL = "WITH " + _WORDS_SQL + \
    "SELECT word, count(*)::BIGINT AS cnt FROM occ GROUP BY word"


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Every word occurrence, in (line_id, pos) order, with the count of that
    word so far: ``line_id, pos, word, cnt``."""
    return aggregates.running_word_count(read_table(spark, base, "word_lines"))


STREAM_WORD_COUNT_SQL = "WITH " + _WORDS_SQL + """
SELECT line_id, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS UNBOUNDED PRECEDING)::BIGINT AS cnt
FROM occ
"""


# --- running values ---------------------------------------------------------------

def running_count(spark: SparkSession, base: str) -> DataFrame:
    """Per click, its user's click count so far: ``seq, user_name, cnt``."""
    return aggregates.running_count(_named_clicks(spark, base)).select(
        "seq", "user_name", "cnt")


RUNNING_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name FROM click_log WHERE user_name IS NOT NULL)
SELECT seq, user_name,
       count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS cnt
FROM c
"""


def state_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """The running count reported as text ``count:N`` after each click."""
    counted = aggregates.running_count(_named_clicks(spark, base))
    return counted.select("seq", "user_name",
                          F.concat(F.lit("count:"), F.col("cnt").cast("string")).alias("value"))


STATE_AGGREGATE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name FROM click_log WHERE user_name IS NOT NULL)
SELECT seq, user_name,
       'count:' || count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS value
FROM c
"""


def running_max(spark: SparkSession, base: str) -> DataFrame:
    """Per click, its user's greatest event time so far, with the url of the
    user's first click: ``seq, user_name, url, max_ts``."""
    out = aggregates.running_max(_named_clicks(spark, base, "url", "ts_ms"))
    return out.select("seq", "user_name", "url", F.col("max_ts_ms").alias("max_ts"))


RUNNING_MAX_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log WHERE user_name IS NOT NULL)
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_ts
FROM c
"""


def running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """Per click, its user's click with the greatest event time so far (the
    earlier click on a tie): ``seq, user_name, best_seq, url, ts_ms``."""
    out = aggregates.running_max_by(_named_clicks(spark, base, "url", "ts_ms"))
    return out.select("seq", "user_name", F.col("best.best_seq").alias("best_seq"),
                      F.col("best.url").alias("url"), F.col("best.ts_ms").alias("ts_ms"))


RUNNING_MAX_BY_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log WHERE user_name IS NOT NULL),
b AS (SELECT seq, user_name,
         max(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 'neg': -seq, 's': seq, 'url': url} END)
           OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
      FROM c)
SELECT seq, user_name, best.s AS best_seq, best.url AS url, best.t AS ts_ms FROM b
"""


def most_active_user(spark: SparkSession, base: str) -> DataFrame:
    """After each click, the user with the highest running count (the newer
    click's user on a tie): ``seq, leader, leader_cnt``."""
    out = aggregates.most_active(_named_clicks(spark, base))
    return out.select("seq", "leader", "leader_cnt")


MOST_ACTIVE_USER_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name FROM click_log WHERE user_name IS NOT NULL),
k AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
                                            ROWS UNBOUNDED PRECEDING) AS cnt FROM c),
l AS (SELECT seq, max({'c': cnt, 's': seq, 'u': user_name})
                    OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lead FROM k)
SELECT seq, lead.u AS leader, lead.c::BIGINT AS leader_cnt FROM l
"""


def count_window_avg(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Count windows: per user, every ``n``-th click emits the integer mean
    time of those ``n`` clicks: ``user_name, grp, avg_ts, last_seq``."""
    c = _named_clicks(spark, base, "ts_ms").where(F.col("ts_ms").isNotNull())
    out = aggregates.count_groups(c, n)
    return out.select("user_name", "grp", F.col("avg_ts_ms").alias("avg_ts"), "last_seq")


COUNT_WINDOW_AVG_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL),
k AS (SELECT *, (row_number() OVER (PARTITION BY user_name ORDER BY seq) - 1) // 5 + 1 AS grp FROM c)
SELECT user_name, grp::BIGINT AS grp, floor(sum(ts_ms::HUGEINT) / 5)::BIGINT AS avg_ts,
       max(seq) AS last_seq
FROM k GROUP BY user_name, grp HAVING count(*) = 5
"""


def moving_avg_ts(spark: SparkSession, base: str, preceding: int = 3) -> DataFrame:
    """Per click, the mean time of its user's current and up to ``preceding``
    earlier clicks in event-time order (whole seconds, then seq), truncated:
    ``seq, user_name, avg_ts``.  A null name is its own partition."""
    c = clicks(spark, base, ["seq", "user_name", "ts_ms"]).where(F.col("ts_ms").isNotNull()) \
        .withColumn("et_s", floor_to("ts_ms", 1000))
    out = ranking.moving_average(c, "user_name", ["et_s", "seq"], "ts_ms", preceding,
                                 "et_s", name="avg_ts")
    return out.select("seq", "user_name", "avg_ts")


MOVING_AVG_TS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log WHERE ts_ms IS NOT NULL)
SELECT seq, user_name,
       trunc(avg(ts_ms::HUGEINT) OVER (PARTITION BY user_name ORDER BY ts_ms // 1000, seq
                           ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))::BIGINT AS avg_ts
FROM c
"""


def click_count_changelog(spark: SparkSession, base: str, view: str = "clicks_changelog") -> DataFrame:
    """The changelog of a SQL count per user: ``+I`` for a user's first click,
    then a ``-U``/``+U`` pair per later click: ``seq, op, user_name, cnt``.

    The per-user count is a SQL statement over a named view; the changelog
    is derived from the running count, one or two rows per click."""
    clicks(spark, base, ["seq", "user_name"]).createOrReplaceTempView(view)
    counted = spark.sql(f"SELECT seq, user_name FROM {view}")
    return aggregates.count_changelog(counted)


CLICK_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name FROM click_log),
k AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
                                            ROWS UNBOUNDED PRECEDING)::BIGINT AS cnt FROM c)
SELECT seq, '+I' AS op, user_name, cnt FROM k WHERE cnt = 1
UNION ALL SELECT seq, '-U', user_name, cnt - 1 FROM k WHERE cnt > 1
UNION ALL SELECT seq, '+U', user_name, cnt FROM k WHERE cnt > 1
"""


def state_ttl(spark: SparkSession, base: str, ttl_ms: int = 3_600_000) -> DataFrame:
    """Per click, the seq of its user's previous click while that is fresh:
    null when there is none or its ``ingest_ts`` is ``ttl_ms`` or more
    before this click's: ``seq, user_name, prev_seq``."""
    c = _named_clicks(spark, base, "ingest_ts").withColumn("__us", F.unix_micros("ingest_ts"))
    block = block_of(c, "seq")
    prev = keyed_previous(c, ["user_name"], ["seq"], block,
                          F.struct(F.col("seq").alias("s"), F.col("__us").alias("us")), 1, "__p")
    p = previous_value("__p")
    fresh = (F.col("__us") - p["us"]) < F.lit(ttl_ms * 1000)
    return prev.select("seq", "user_name", F.when(fresh, p["s"]).alias("prev_seq"))


STATE_TTL_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ingest_ts FROM click_log WHERE user_name IS NOT NULL),
p AS (SELECT seq, user_name, epoch_us(ingest_ts) AS us,
             lag(seq) OVER (PARTITION BY user_name ORDER BY seq) AS ps,
             lag(epoch_us(ingest_ts)) OVER (PARTITION BY user_name ORDER BY seq) AS pus FROM c)
SELECT seq, user_name, CASE WHEN us - pus < 3600000000 THEN ps END AS prev_seq FROM p
"""


# --- final keyed states -------------------------------------------------------------

def state_last_event(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the click with the greatest seq: ``user_name, seq, url,
    ts_ms``."""
    return aggregates.latest_per_key(_named_clicks(spark, base, "url", "ts_ms"),
                                     "user_name", "seq", ["url", "ts_ms"])


STATE_LAST_EVENT_SQL = """
SELECT DISTINCT user_name, seq, url, ts_ms FROM click_log WHERE user_name IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_name)
"""


def state_history(spark: SparkSession, base: str) -> DataFrame:
    """Per user, all clicks as ``(seq, url, ts_ms)`` ordered by seq.

    The result holds a user's whole history in one row, so its size is that
    of the user's data; it is built from per-block sorted lists that are
    concatenated in block order, never sorted whole in one task."""
    c = _named_clicks(spark, base, "url", "ts_ms")
    return aggregates.history_per_key(c, "user_name", "seq", ["url", "ts_ms"],
                                      block=block_of(c, "seq"))


STATE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log WHERE user_name IS NOT NULL)
SELECT user_name, list({'seq': seq, 'url': url, 'ts_ms': ts_ms} ORDER BY seq) AS history
FROM c GROUP BY user_name
"""


def state_map_count(spark: SparkSession, base: str, sub_key: str = "user_name") -> DataFrame:
    """Per user, a map from each sub-key value (``user_name`` or ``url``) to
    its click count: ``user_name, counts``."""
    cols = ["url"] if sub_key == "url" else []
    return aggregates.count_map_per_key(_named_clicks(spark, base, *cols),
                                        "user_name", sub_key)


STATE_MAP_COUNT_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name FROM click_log WHERE user_name IS NOT NULL)
SELECT user_name, MAP([user_name], [count(*)::BIGINT]) AS counts FROM c GROUP BY user_name
"""


def state_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the url of the first click and the time of the last-arrived
    click: ``user_name, url, ts_ms``."""
    c = _named_clicks(spark, base, "url", "ts_ms")
    return c.groupBy("user_name").agg(F.min_by("url", "seq").alias("url"),
                                      F.max_by("ts_ms", "seq").alias("ts_ms"))


STATE_REDUCE_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log WHERE user_name IS NOT NULL),
f AS (SELECT user_name, seq, url, ts_ms,
             min(seq) OVER (PARTITION BY user_name) AS lo, max(seq) OVER (PARTITION BY user_name) AS hi
      FROM c)
SELECT user_name, max(CASE WHEN seq = lo THEN url END) AS url,
       max(CASE WHEN seq = hi THEN ts_ms END) AS ts_ms
FROM f GROUP BY user_name
"""


# --- whole-table SQL rankings -----------------------------------------------------------

def top_n_users(spark: SparkSession, base: str, n: int = 2,
                view: str = "clicks_for_top_users") -> DataFrame:
    """SQL top ``n`` users by click count over the whole table, a null name
    being its own group ranked after all names: ``rn, user_name, cnt``.

    The rank filter lets each partition keep its own top ``n`` before the
    single final merge."""
    clicks(spark, base, ["seq", "user_name"]).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT CAST(rn AS INT) AS rn, user_name, cnt FROM (
          SELECT user_name, cnt,
                 row_number() OVER (ORDER BY cnt DESC, user_name ASC NULLS LAST) AS rn
          FROM (SELECT user_name, count(*) AS cnt FROM {view} GROUP BY user_name))
        WHERE rn <= {int(n)}""")


TOP_N_USERS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name FROM click_log),
k AS (SELECT user_name, count(*)::BIGINT AS cnt FROM c GROUP BY user_name),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, user_name ASC NULLS LAST) AS rn FROM k)
SELECT rn::INTEGER AS rn, user_name, cnt FROM r WHERE rn <= 2
"""
