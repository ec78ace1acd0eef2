"""Per-click jobs: ingest and validation of the raw feeds, derived event
time, projections, filters, flat maps, routing, repartitioning, stream
connection and union.

All of these are narrow (row-local) plans on built-in expressions except
where a re-delivery has to be removed, which costs one shuffle on the
record identity, and the explicit repartitions, which are the point of
those jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.time import et_millis, et_seconds
from clickweave.operators.sizing import broadcast_if_small
from clickweave.plans.tables import PARSED_CLICKS_SQL, parse_click_lines, parsed_clicks
from clickweave.session import ship_code, use_utc
from clickweave.sources.tables import clicks, read_table

# --- ingest and validation ---------------------------------------------------


def click_lines_ingest(spark: SparkSession, base: str, rejects: str | None = None) -> DataFrame:
    """Typed clicks from the good lines of the text feed: ``line_id,
    user_name, url, ts_ms``.  The other lines are written to the folder
    ``rejects``, if one is given."""
    if rejects:
        click_lines_rejects(spark, base).write.parquet(rejects)
    return parsed_clicks(spark, base)


def click_lines_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the text feed that do not parse: ``line_id, line``."""
    p = parse_click_lines(read_table(spark, base, "click_lines"))
    return p.where(~F.col("ok")).select("line_id", "line")


CLICK_LINES_INGEST_SQL = "WITH " + PARSED_CLICKS_SQL + \
    "SELECT line_id, user_name, url, ts_ms FROM parsed"


def click_log_clean(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Complete distinct clicks with their event time: ``seq, user_name,
    url, ts_ms, et, ingest_ts``; values exactly as delivered.  Incomplete
    clicks are written to the folder ``quarantine``, if one is given."""
    use_utc(spark)
    if quarantine:
        click_log_quarantine(spark, base).write.parquet(quarantine)
    c = clicks(spark, base)
    complete = c.where(F.col("user_name").isNotNull() & F.col("url").isNotNull()
                       & F.col("ts_ms").isNotNull())
    return complete.select("seq", "user_name", "url", "ts_ms",
                           et_millis("ts_ms").alias("et"), "ingest_ts")


def click_log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clicks missing a user, url or time: the quarantine output."""
    c = clicks(spark, base)
    return c.where(F.col("user_name").isNull() | F.col("url").isNull()
                   | F.col("ts_ms").isNull())


CLICK_LOG_CLEAN_SQL = """
SELECT DISTINCT seq, user_name, url, ts_ms, make_timestamp(ts_ms * 1000) AS et, ingest_ts
FROM click_log WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
"""


def derive_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Both event-time columns: ``et_sec`` cut to whole seconds and ``et_ms``
    keeping milliseconds, as UTC timestamps."""
    use_utc(spark)
    c = clicks(spark, base, ["seq", "ts_ms"])
    return c.select("seq", "ts_ms", et_seconds("ts_ms").alias("et_sec"),
                    et_millis("ts_ms").alias("et_ms"))


DERIVE_EVENT_TIME_SQL = """
SELECT DISTINCT seq, ts_ms, make_timestamp((ts_ms // 1000) * 1000000) AS et_sec,
       make_timestamp(ts_ms * 1000) AS et_ms
FROM click_log
"""

# --- projections, filters and flat maps ----------------------------------------


def project_user(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct click mapped to its user name, as delivered."""
    return clicks(spark, base, ["seq", "user_name"])


PROJECT_USER_SQL = "SELECT DISTINCT seq, user_name FROM click_log"


def filter_user(spark: SparkSession, base: str, user: str = "harvest_bot") -> DataFrame:
    """Clicks of one user, compared exactly.  The equality is pushed into the
    Parquet scan as a row-group filter before the de-duplicating shuffle."""
    c = read_table(spark, base, "click_log").select("seq", "user_name", "url", "ts_ms") \
        .where(F.col("user_name") == F.lit(user))
    return c.dropDuplicates(["seq"])


FILTER_USER_SQL = """
SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log WHERE user_name = 'harvest_bot'
"""


def _fields(pos_values: list[tuple[int, object]]):
    return F.array(*[F.struct(F.lit(p).cast("int").alias("pos"), v.alias("value"))
                     for p, v in pos_values])


def explode_fields(spark: SparkSession, base: str) -> DataFrame:
    """Three text rows per click: user (pos 1), url (2), event time (3)."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"])
    rows = _fields([(1, F.col("user_name")), (2, F.col("url")),
                    (3, F.col("ts_ms").cast("string"))])
    return c.select("seq", F.inline(rows))


EXPLODE_FIELDS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log)
SELECT seq, 1 AS pos, user_name AS value FROM c
UNION ALL SELECT seq, 2, url FROM c
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM c
"""


def explode_conditional(spark: SparkSession, base: str,
                        user: str = "harvest_bot") -> DataFrame:
    """Three rows (user, url, time) for one user's clicks, the user name
    alone for every other click."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"])
    three = _fields([(1, F.col("user_name")), (2, F.col("url")),
                     (3, F.col("ts_ms").cast("string"))])
    one = _fields([(1, F.col("user_name"))])
    rows = F.when(F.col("user_name") == F.lit(user), three).otherwise(one)
    return c.select("seq", F.inline(rows))


EXPLODE_CONDITIONAL_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log)
SELECT seq, 1 AS pos, user_name AS value FROM c
UNION ALL SELECT seq, 2, url FROM c WHERE user_name = 'harvest_bot'
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM c WHERE user_name = 'harvest_bot'
"""

# --- routing -------------------------------------------------------------------


def route_clicks(df: DataFrame, first: str, second: str) -> DataFrame:
    """Add ``route``: 'first' or 'second' for the two named users (the first
    match wins), 'main' for everyone else, null names included."""
    u = F.col("user_name")
    route = F.when(u == F.lit(first), "first").when(u == F.lit(second), "second") \
        .otherwise("main")
    return df.withColumn("route", route)


def split_stream(spark: SparkSession, base: str, first: str = "harvest_bot",
                 second: str = "ustny_79", routes: str | None = None) -> DataFrame:
    """Every distinct click with its route: ``seq, user_name, url, ts_ms,
    route``.  With a folder ``routes``, each route is written to its own output
    ``routes/route=<name>``, in one pass, and the result is read from there."""
    routed = route_clicks(clicks(spark, base, ["seq", "user_name", "url", "ts_ms"]), first, second)
    if not routes:
        return routed
    routed.write.partitionBy("route").parquet(routes)
    return spark.read.schema(routed.schema).parquet(routes)


SPLIT_STREAM_SQL = """
SELECT DISTINCT seq, user_name, url, ts_ms,
       CASE WHEN user_name = 'harvest_bot' THEN 'first'
            WHEN user_name = 'ustny_79' THEN 'second' ELSE 'main' END AS route
FROM click_log
"""

# --- repartitioning ----------------------------------------------------------------


def place_rows(df: DataFrame, target, partitions: int) -> DataFrame:
    """Move each row to partition ``target`` (an int column in
    ``[0, partitions)``) and add ``part``, the partition that holds it."""
    return df.repartitionById(partitions, target).withColumn("part", F.spark_partition_id())


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows to ``partitions`` partitions in turn, so sizes differ by at
    most one row.

    A row's global position is the offset of its input partition (a prefix
    sum over one row per input partition) plus its place inside it; the
    per-partition table is the only thing that is ranked in one task."""
    pid = F.spark_partition_id().cast("long")
    tagged = df.withColumn("__pid", pid).withColumn(
        "__pos", F.monotonically_increasing_id() - pid * F.lit(1 << 33))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    joined = tagged.join(broadcast_if_small(offsets), "__pid")
    target = F.pmod(F.coalesce("__off", F.lit(0)) + F.col("__pos"), F.lit(partitions)).cast("int")
    return place_rows(joined.withColumn("__t", target), F.col("__t"), partitions) \
        .drop("__pid", "__pos", "__off", "__t")


def repartition_even(spark: SparkSession, base: str, partitions: int = 4,
                     mode: str = "round_robin", seed: int = 7) -> DataFrame:
    """Every input row (re-deliveries included) redistributed over
    ``partitions`` partitions: ``seq, user_name, url, ts_ms, part``.

    ``mode`` is ``round_robin`` (sizes within one row), ``random`` or
    ``single`` (all rows in partition 0)."""
    df = read_table(spark, base, "click_log").select("seq", "user_name", "url", "ts_ms")
    if mode == "round_robin":
        return round_robin(df, partitions)
    if mode == "random":
        target = F.floor(F.rand(seed) * partitions).cast("int")
        return place_rows(df.withColumn("__t", target), F.col("__t"), partitions).drop("__t")
    if mode == "single":
        return df.repartition(1).withColumn("part", F.spark_partition_id())
    raise ValueError(f"unknown mode {mode!r}")


def repartition_by_rule(spark: SparkSession, base: str, partitions: int = 4,
                        rule: Callable | None = None) -> DataFrame:
    """Clicks placed by a user rule over ``partitions`` partitions; the
    default rule is ``ts_ms mod 2``.  ``rule`` maps the frame's columns to
    an int column."""
    c = clicks(spark, base, ["seq", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    target = rule(c) if rule else F.pmod(F.col("ts_ms"), F.lit(2)).cast("int")
    return place_rows(c.withColumn("__t", target), F.col("__t"), partitions) \
        .select("seq", "ts_ms", "part")


REPARTITION_BY_RULE_SQL = """
SELECT DISTINCT seq, ts_ms, (ts_ms % 2)::INTEGER AS part FROM click_log WHERE ts_ms IS NOT NULL
"""

# --- user functions with setup and teardown -------------------------------------------


class UrlLength:
    """A mapping function with a lifecycle: ``open`` once per task with the
    task's index, ``map`` per Arrow batch, ``close`` once after the last
    batch (also when the task fails)."""

    def open(self, task_index: int) -> None:
        self.task_index = task_index
        self.rows = 0

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(batch)
        lengths = batch["url"].str.len().astype("Int32")
        return pd.DataFrame({"seq": batch["seq"], "url_len": lengths,
                             "task_index": pd.Series(self.task_index, index=batch.index,
                                                     dtype="int32")})

    def close(self) -> None:
        self.rows = 0


def map_with_lifecycle(df: DataFrame, factory: Callable[[], object], schema: str) -> DataFrame:
    """Run a lifecycle function (see :class:`UrlLength`) over each partition
    with ``mapInPandas``: rows travel as Arrow batches, and setup and
    teardown run once per task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        fn = factory()
        fn.open(TaskContext.get().partitionId())
        try:
            for b in batches:
                yield fn.map(b)
        finally:
            fn.close()
    return df.mapInPandas(run, schema)


def map_with_setup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct click's url length in code points, with the index of the
    task that mapped it: ``seq, url_len, task_index``."""
    ship_code()
    c = clicks(spark, base, ["seq", "url"])
    return map_with_lifecycle(c, UrlLength, "seq long, url_len int, task_index int")


# --- connected and united streams ----------------------------------------------------


def connect_map(spark: SparkSession, base: str) -> DataFrame:
    """An int side (url lengths) and a long side (click times) of different
    types mapped into one text stream: ``seq, side, text``."""
    c = clicks(spark, base, ["seq", "url", "ts_ms"])
    ints = c.where(F.col("url").isNotNull()).select(
        "seq", F.lit("int").alias("side"),
        F.concat(F.lit("integer:"), F.length("url").cast("string")).alias("text"))
    longs = c.where(F.col("ts_ms").isNotNull()).select(
        "seq", F.lit("long").alias("side"),
        F.concat(F.lit("long"), F.col("ts_ms").cast("string")).alias("text"))
    return ints.unionByName(longs)


CONNECT_MAP_SQL = """
WITH c AS (SELECT DISTINCT seq, url, ts_ms FROM click_log)
SELECT seq, 'int' AS side, 'integer:' || length(url) AS text FROM c WHERE url IS NOT NULL
UNION ALL
SELECT seq, 'long', 'long' || ts_ms FROM c WHERE ts_ms IS NOT NULL
"""


def union_streams(spark: SparkSession, base: str) -> DataFrame:
    """Both click feeds in one frame, duplicates kept: ``source, id,
    user_name, url, ts_ms``.  In a stream the merged watermark is the
    smaller of the two inputs' (Spark's default ``min`` policy)."""
    a = clicks(spark, base, ["seq", "user_name", "url", "ts_ms"]).select(
        F.lit("click_log").alias("source"), F.col("seq").alias("id"),
        "user_name", "url", "ts_ms")
    b = parsed_clicks(spark, base).select(
        F.lit("click_lines").alias("source"), F.col("line_id").alias("id"),
        "user_name", "url", "ts_ms")
    return a.unionByName(b)


UNION_STREAMS_SQL = "WITH " + PARSED_CLICKS_SQL + """,
a AS (SELECT DISTINCT seq, user_name, url, ts_ms FROM click_log)
SELECT 'click_log' AS source, seq AS id, user_name, url, ts_ms FROM a
UNION ALL
SELECT 'click_lines', line_id, user_name, url, ts_ms FROM parsed
"""
