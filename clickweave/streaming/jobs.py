"""Structured Streaming forms of the click jobs.

Every job reads a raw feed as a stream of files (see
:func:`clickweave.sources.tables.stream_table`), runs over the input that
has landed with ``trigger(availableNow=True)`` and writes through one of
the sinks of :mod:`clickweave.streaming.runner`, so a job restarted with
the same checkpoint folder resumes exactly where it stopped.

Re-deliveries of a click are identical rows.  Window counts, rankings and
payment outcomes drop none but these, whatever file brings a row
(:func:`arrived_click_stream`).  Joins and sessions run on Spark's own
event-time state (:func:`timed_click_stream`), where rows more than ``delay_ms``
behind the newest event time are dropped and state is evicted at that age.

``delay_ms`` has no default, as only the caller knows the input.  With a delay
that covers its disorder, the final rows equal those of the batch job of the same
name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickweave.functions.text import java_split
from clickweave.functions.time import et_millis, floor_to
from clickweave.operators.aggregates import running_word_count, word_count
from clickweave.operators.joins import match_rules
from clickweave.operators.ranking import moving_average, rank_within, top_n
from clickweave.operators.windows import window_count, with_cumulating_window, with_window
from clickweave.plans.sinks import relay_click_messages
from clickweave.plans.tables import parse_click_lines
from clickweave.session import use_utc
from clickweave.sources.tables import read_table, stream_table
from clickweave.streaming.runner import (DEFAULT_TIMEOUT_S, append_to_folder, await_done,
                                         close_groups, held_rows, read_latest, upsert_batches)


def timed_click_stream(spark: SparkSession, source: str, delay_ms: int,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Distinct timed clicks of ``source/click_log.parquet`` as a stream with
    an event-time column ``et`` and a watermark ``delay_ms`` behind it."""
    use_utc(spark)
    s = stream_table(spark, source, "click_log", files_per_trigger)
    s = (s.where(F.col("ts_ms").isNotNull())
         .withColumn("et", et_millis("ts_ms"))
         .withWatermark("et", f"{int(delay_ms)} milliseconds"))
    return s.dropDuplicates(["seq", "et"])


def arrived_click_stream(spark: SparkSession, source: str, arrival_delay_ms: int | None = None,
                         files_per_trigger: int | None = None, table: str = "click_log") -> DataFrame:
    """Distinct clicks of ``source/<table>.parquet`` as a stream, those with a
    late event time, or none, included.

    Every ``seq`` is remembered, in the state store on disk, so a click counts
    once whenever its file lands.  Where files never come later than
    ``arrival_delay_ms`` behind the newest arrival, giving that limit bounds the
    state; clicks of files that do come later are then dropped."""
    use_utc(spark)
    clicks = stream_table(spark, source, table, files_per_trigger)
    if arrival_delay_ms is None:
        return clicks.dropDuplicates(["seq"])
    return clicks.withWatermark("ingest_ts", f"{int(arrival_delay_ms)} milliseconds") \
        .dropDuplicates(["seq", "ingest_ts"])


def url_view_count_stream(spark: SparkSession, source: str, folder: str,
                          checkpoint: str, size: int = 10_000,
                          files_per_trigger: int | None = None,
                          timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Views per url and tumbling window, kept up to date: ``url, cnt,
    window_start_ms, window_end_ms``.

    Each micro-batch writes the counts of its own clicks, and the result adds
    them up.  So a click counts however late it is, and no window is kept in
    memory."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).where(F.col("url").isNotNull())

    def count(batch: DataFrame, batch_id: int) -> None:
        window_count(batch, "url", size).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    await_done(clicks.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).queryName("url_view_count").start(), timeout_s)
    return _added_up(spark.read.parquet(folder), "url").select("url", "cnt", "window_start_ms", "window_end_ms")


def _added_up(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key, "window_start_ms", "window_end_ms").agg(F.sum("cnt").alias("cnt"))


def _closing_counts(spark: SparkSession, windowed: DataFrame, key: str, folder: str, checkpoint: str, give, **options) -> None:
    """Count the rows of ``windowed``, a stream with ``window_start_ms`` and
    ``window_end_ms``, per ``key`` and window.  ``give`` gets windows as they
    close, see :func:`clickweave.streaming.runner.close_groups`."""
    names = [key, "window_start_ms", "window_end_ms"]

    def merge(held: DataFrame, batch: DataFrame) -> DataFrame:
        new = batch.select(*names, F.lit(1).cast("long").alias("cnt"), F.col("ts_ms").alias("newest_ms"))
        return held.unionByName(new).groupBy(*names).agg(F.sum("cnt").alias("cnt"), F.max("newest_ms").alias("newest_ms"))

    close_groups(spark, windowed, folder, checkpoint,
                 f"{key} string, window_start_ms long, window_end_ms long, cnt long, newest_ms long",
                 merge=merge, closed=lambda time: F.col("window_end_ms") <= time, give=give, **options)


def closed_window_counts_stream(spark: SparkSession, source: str, folder: str,
                                checkpoint: str, size: int = 10_000,
                                *, delay_ms: int, end_of_input: bool = False,
                                files_per_trigger: int | None = None,
                                timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Views per url and tumbling window, each written once, when the window
    closes: ``url, cnt, window_start_ms, window_end_ms``.

    A window closes when a click ``delay_ms`` newer than its end has come, or
    with ``end_of_input``.  A click that comes later still is written as a count
    of its own, which the result adds."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).where(F.col("url").isNotNull())
    _closing_counts(spark, with_window(clicks, size), "url", folder, checkpoint,
                    lambda windows, *_: {"counts": windows.drop("newest_ms")},
                    delay_ms=delay_ms, end_of_input=end_of_input, name="closed_window_counts", timeout_s=timeout_s)
    return _added_up(spark.read.parquet(f"{folder}/counts"), "url").select("url", "cnt", "window_start_ms", "window_end_ms")


def cumulating_counts_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                             step: int = 10_000, size: int = 30_000, *, delay_ms: int, end_of_input: bool = False,
                             files_per_trigger: int | None = None,
                             timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Clicks per user over the first ``step``, ``2*step``, ... ms of each
    ``size`` window, each count written once its part of the window has passed,
    while the window is still open: ``user_name, window_start_ms, window_end_ms,
    cnt``.  Times are whole seconds.  Late clicks count as in
    :func:`closed_window_counts_stream`."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).withColumn("et_ms", floor_to("ts_ms", 1000))
    _closing_counts(spark, with_cumulating_window(clicks, step, size, "et_ms"), "user_name", folder, checkpoint,
                    lambda windows, *_: {"counts": windows.drop("newest_ms")},
                    delay_ms=delay_ms, end_of_input=end_of_input, name="cumulating_counts", timeout_s=timeout_s)
    return _added_up(spark.read.parquet(f"{folder}/counts"), "user_name").select("user_name", "window_start_ms", "window_end_ms", "cnt")


def word_count_stream(spark: SparkSession, source: str, folder: str,
                      checkpoint: str, files_per_trigger: int | None = None,
                      timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Occurrences of every word over the text lines that have arrived,
    updated per micro-batch: ``word, cnt``.  Lines split at single spaces,
    Java style, as in the batch word count."""
    lines = stream_table(spark, source, "word_lines", files_per_trigger)
    counts = lines.select(F.explode(java_split("line", " ")).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    upsert_batches(counts, folder, checkpoint, name="word_count", timeout_s=timeout_s)
    return read_latest(spark, folder, ["word"]).select("word", "cnt")


def word_occurrences_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                            files_per_trigger: int | None = None,
                            timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Every word occurrence with the count of that word so far: ``line_id, pos,
    word, cnt``.

    A micro-batch counts its own lines in ``line_id`` order and adds what each word
    had before, which ``folder/totals`` keeps as one row per word.  So the counts
    don't depend on how lines are cut into files, if files land in that order."""
    lines = stream_table(spark, source, "word_lines", files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        before = held_rows(spark, f"{folder}/totals", batch_id, "word string, total long")
        running_word_count(batch).join(before, "word", "left") \
            .select("line_id", "pos", "word", (F.col("cnt") + F.coalesce("total", F.lit(0))).alias("cnt")) \
            .write.mode("overwrite").parquet(f"{folder}/words/batch={batch_id}")
        before.unionByName(word_count(batch).withColumnRenamed("cnt", "total")).groupBy("word").agg(F.sum("total").alias("total")) \
            .write.mode("overwrite").parquet(f"{folder}/totals/batch={batch_id}")

    await_done(lines.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).queryName("word_occurrences").start(), timeout_s)
    return spark.read.parquet(f"{folder}/words").select("line_id", "pos", "word", "cnt")


RUNNING_COUNT_OUT = "seq long, user_name string, cnt long"
RUNNING_COUNT_STATE = "cnt long"


def _count_so_far(key: tuple, batches: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    """One user's clicks of one micro-batch, numbered after the clicks of
    earlier batches.  The state is one number per user."""
    (cnt,) = state.get if state.exists else (0,)
    seqs = np.sort(np.concatenate([rows["seq"].to_numpy("int64") for rows in batches]))
    state.update((cnt + len(seqs),))
    yield pd.DataFrame({"seq": seqs, "user_name": pd.Series([key[0]] * len(seqs), dtype=object),
                        "cnt": np.arange(cnt + 1, cnt + len(seqs) + 1)})


def counted_clicks(clicks: DataFrame) -> DataFrame:
    """Each click of a stream of distinct ones with its user's count so far:
    ``seq, user_name, cnt``.  A missing name is a user of its own."""
    return clicks.select("seq", "user_name").groupBy("user_name").applyInPandasWithState(
        _count_so_far, RUNNING_COUNT_OUT, RUNNING_COUNT_STATE, "append", GroupStateTimeout.NoTimeout)


def running_count_stream(spark: SparkSession, source: str, folder: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Per click, its user's click count so far, kept in keyed state across
    micro-batches: ``seq, user_name, cnt``.

    If files land in seq order, the count of a click is the one the batch
    job gives it; otherwise clicks count in the order in which their files
    landed, and none is lost.  A micro-batch hands each user's new clicks to
    one pandas call, so ``files_per_trigger`` bounds what a hot user puts in
    one task."""
    s = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger) \
        .where(F.col("user_name").isNotNull())
    counted = counted_clicks(s)
    append_to_folder(counted, folder, checkpoint, name="running_count", timeout_s=timeout_s)
    return spark.read.parquet(folder).select("seq", "user_name", "cnt")


def click_archive_stream(spark: SparkSession, source: str, folder: str,
                         checkpoint: str, arrival_delay_ms: int | None = None,
                         files_per_trigger: int | None = None,
                         timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Distinct clicks appended to Parquet files exactly once: ``seq,
    user_name, url, ts_ms``.  The file sink commits each micro-batch in
    its log together with the source offsets, so a run that fails or is
    stopped and started again with the same checkpoint neither loses nor
    repeats a click.  Clicks with a late event time, or none, are archived
    like any other."""
    clicks = arrived_click_stream(spark, source, arrival_delay_ms, files_per_trigger) \
        .select("seq", "user_name", "url", "ts_ms")
    append_to_folder(clicks, folder, checkpoint, name="click_archive", timeout_s=timeout_s)
    return spark.read.parquet(folder).select("seq", "user_name", "url", "ts_ms")


def relay_lines_stream(spark: SparkSession, source: str, folder: str,
                       checkpoint: str, files_per_trigger: int | None = None,
                       timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Raw click text lines as they land, relayed as formatted click
    messages into Parquet files: ``line_id, value``; bad lines are
    dropped."""
    use_utc(spark)
    lines = stream_table(spark, source, "click_lines", files_per_trigger) \
        .withColumnRenamed("line", "value")
    append_to_folder(relay_click_messages(lines), folder, checkpoint,
                     name="relay_lines", timeout_s=timeout_s)
    return spark.read.parquet(folder).select("line_id", "value")


def kafka_relay(spark: SparkSession, servers: str, source_topic: str,
                sink_topic: str, checkpoint: str,
                timeout_s: int | None = DEFAULT_TIMEOUT_S):
    """Relay raw click messages from one Kafka topic to another, formatted
    as click messages; bad messages are dropped.  Needs Spark's Kafka
    connector on the classpath.  The message offset stands in for the line
    id, and relayed messages carry no key."""
    use_utc(spark)
    messages = (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", source_topic)
                .option("startingOffsets", "earliest").load()
                .select(F.col("offset").alias("line_id"),
                        F.col("value").cast("string").alias("value")))
    relayed = relay_click_messages(messages).select("value")
    query = (relayed.writeStream.format("kafka")
             .option("kafka.bootstrap.servers", servers)
             .option("topic", sink_topic)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return await_done(query, timeout_s)


def timed_order_stream(spark: SparkSession, source: str, delay_ms: int,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Distinct app payments of ``source/app_payments.parquet`` with a user
    and a time, as a stream with event time ``et`` and a watermark
    ``delay_ms`` behind it; re-deliveries share ``order_id``."""
    use_utc(spark)
    s = stream_table(spark, source, "app_payments", files_per_trigger)
    s = (s.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
         .withColumn("et", et_millis("ts_ms"))
         .withWatermark("et", f"{int(delay_ms)} milliseconds"))
    return s.dropDuplicates(["order_id", "et"])


def interval_join_stream(spark: SparkSession, source: str, folder: str,
                         checkpoint: str, lower: int = -5000, upper: int = 10_000,
                         *, delay_ms: int,
                         files_per_trigger: int | None = None,
                         timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Each app payment with the same user's clicks from ``lower`` to
    ``upper`` ms around it, both bounds inclusive, as a stream-stream inner
    join: ``order_id, click_seq, user_name, order_ts_ms, click_ts_ms, url``.

    The time range in the join condition and the watermarks on both inputs
    bound the join state: a click is dropped from state once no payment
    still to come can reach it, and a payment likewise.  Pairs are appended
    as they are found, each once."""
    o = timed_order_stream(spark, source, delay_ms, files_per_trigger).select(
        "order_id", F.col("user_name").alias("o_user"),
        F.col("ts_ms").alias("order_ts_ms"), F.col("et").alias("o_et"))
    c = timed_click_stream(spark, source, delay_ms, files_per_trigger) \
        .where(F.col("user_name").isNotNull()).select(
            F.col("seq").alias("click_seq"), F.col("user_name").alias("c_user"), "url",
            F.col("ts_ms").alias("click_ts_ms"), F.col("et").alias("c_et"))
    cond = ((F.col("o_user") == F.col("c_user"))
            & (F.col("c_et") >= F.col("o_et") + F.expr(f"INTERVAL {int(lower)} MILLISECONDS"))
            & (F.col("c_et") <= F.col("o_et") + F.expr(f"INTERVAL {int(upper)} MILLISECONDS")))
    pairs = o.join(c, cond, "inner").select(
        "order_id", "click_seq", F.col("o_user").alias("user_name"),
        "order_ts_ms", "click_ts_ms", "url")
    append_to_folder(pairs, folder, checkpoint, name="interval_join", timeout_s=timeout_s)
    return spark.read.parquet(folder).select(
        "order_id", "click_seq", "user_name", "order_ts_ms", "click_ts_ms", "url")


def window_join_stream(spark: SparkSession, source: str, folder: str,
                       checkpoint: str, size: int = 5000, *, delay_ms: int,
                       files_per_trigger: int | None = None,
                       timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Clicks and app payments of the same user in the same tumbling window,
    as a stream-stream inner join on user and window: ``user_name,
    window_start_ms, click_seq, click_ts_ms, order_id, order_ts_ms``.

    Joining on the ``window`` column of both sides lets the watermark evict
    a window's rows from the join state once the window has closed."""
    span = f"{int(size)} milliseconds"
    c = timed_click_stream(spark, source, delay_ms, files_per_trigger) \
        .where(F.col("user_name").isNotNull()).select(
            F.col("user_name").alias("c_user"), F.window("et", span).alias("c_w"),
            F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"))
    o = timed_order_stream(spark, source, delay_ms, files_per_trigger).select(
        F.col("user_name").alias("o_user"), F.window("et", span).alias("o_w"),
        "order_id", F.col("ts_ms").alias("order_ts_ms"))
    pairs = c.join(o, (F.col("c_user") == F.col("o_user")) & (F.col("c_w") == F.col("o_w")),
                   "inner").select(
        F.col("c_user").alias("user_name"), F.unix_millis("c_w.start").alias("window_start_ms"),
        "click_seq", "click_ts_ms", "order_id", "order_ts_ms")
    append_to_folder(pairs, folder, checkpoint, name="window_join", timeout_s=timeout_s)
    return spark.read.parquet(folder).select(
        "user_name", "window_start_ms", "click_seq", "click_ts_ms", "order_id", "order_ts_ms")


def session_count_stream(spark: SparkSession, source: str, folder: str,
                         checkpoint: str, gap: int = 10, *, delay_ms: int,
                         files_per_trigger: int | None = None,
                         timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Clicks per user session, a session closing after more than ``gap`` ms
    without a click: ``user_name, session_start_ms, session_end_ms, cnt``.

    Spark's ``session_window`` merges the sessions of each micro-batch with
    those held in state; a session is appended once, when the watermark
    passes its end, so sessions still open when the input runs out stay in
    state until later input closes them."""
    clicks = timed_click_stream(spark, source, delay_ms, files_per_trigger) \
        .where(F.col("user_name").isNotNull())
    sessions = clicks.groupBy(
        "user_name", F.session_window("et", f"{int(gap)} milliseconds").alias("s")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    out = sessions.select("user_name", F.unix_millis("s.start").alias("session_start_ms"),
                          F.unix_millis("s.end").alias("session_end_ms"), "cnt")
    append_to_folder(out, folder, checkpoint, name="session_count", timeout_s=timeout_s)
    return spark.read.parquet(folder).select(
        "user_name", "session_start_ms", "session_end_ms", "cnt")


def sliding_top_urls_stream(spark: SparkSession, source: str, folder: str,
                            checkpoint: str, n: int = 1, size: int = 10_000,
                            slide: int = 5_000, *, delay_ms: int, end_of_input: bool = False,
                            files_per_trigger: int | None = None,
                            timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """The ``n`` most viewed urls of each sliding window, ranked once, when the
    window has closed: ``window_start_ms, window_end_ms, rn, url, cnt``.

    A window closes when a click ``delay_ms`` newer than its end has come, or
    with ``end_of_input``.  Counts of clicks that come later still go to
    ``folder/late``, as the ranking stands."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).where(F.col("url").isNotNull())

    def rank(windows: DataFrame, before: int | None, _: int) -> dict[str, DataFrame]:
        late = F.lit(False) if before is None else F.col("window_end_ms") <= before
        ranked = rank_within(windows.where(~late), ["window_start_ms"], [F.col("cnt").desc(), F.col("url").asc()], n)
        return {"ranked": ranked.select("window_start_ms", "window_end_ms", F.col("rn").cast("int").alias("rn"), "url", "cnt"),
                "late": windows.where(late).drop("newest_ms")}

    _closing_counts(spark, with_window(clicks, size, slide), "url", folder, checkpoint, rank,
                    delay_ms=delay_ms, end_of_input=end_of_input, name="sliding_top_urls", timeout_s=timeout_s)
    return spark.read.parquet(f"{folder}/ranked").select("window_start_ms", "window_end_ms", "rn", "url", "cnt")


def window_uv_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, size: int = 10_000,
                     *, delay_ms: int, end_of_input: bool = False, files_per_trigger: int | None = None,
                     timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Exact distinct users per tumbling window, written once, when the window
    closes: ``window_start_ms, window_end_ms, uv``.

    Until then each user of the window is one row.  What comes more than
    ``delay_ms`` late goes to ``folder/late``."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).where(F.col("user_name").isNotNull())

    def count_users(users: DataFrame, before: int | None, _: int) -> dict[str, DataFrame]:
        late = F.lit(False) if before is None else F.col("window_end_ms") <= before
        return {"users": users.where(~late).groupBy("window_start_ms", "window_end_ms").agg(F.count("*").alias("uv")),
                "late": users.where(late).drop("newest_ms")}

    _closing_counts(spark, with_window(clicks, size), "user_name", folder, checkpoint, count_users,
                    delay_ms=delay_ms, end_of_input=end_of_input, name="window_uv", timeout_s=timeout_s)
    return spark.read.parquet(f"{folder}/users").select("window_start_ms", "window_end_ms", "uv")


def top_users_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, n: int = 2,
                     files_per_trigger: int | None = None, view: str = "arrived_clicks",
                     timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """The ``n`` users with most clicks so far: ``rn, user_name, cnt``.

    A SQL count over the stream feeds the ranking, and every micro-batch writes
    it anew to ``folder/batch=<id>``; the result is the newest.  A missing name
    is a user of its own, after all others with as many clicks."""
    arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).createOrReplaceTempView(view)
    counts = spark.sql(f"SELECT user_name, count(*) AS cnt FROM {view} GROUP BY user_name")

    def rank(users: DataFrame, batch_id: int) -> None:
        top_n(users, [F.col("cnt").desc(), F.col("user_name").asc_nulls_last()], n) \
            .select("rn", "user_name", "cnt").write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    await_done(counts.writeStream.outputMode("complete").foreachBatch(rank).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).queryName("top_users").start(), timeout_s)
    newest = spark.read.parquet(folder).agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{folder}/batch={newest}")


def moving_average_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, preceding: int = 3,
                          *, delay_ms: int, end_of_input: bool = False, files_per_trigger: int | None = None,
                          timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Per click, the mean time of its user's current and up to ``preceding``
    earlier clicks in event-time order (whole seconds, then seq): ``seq,
    user_name, avg_ts``.

    Clicks wait until no earlier one is expected, ``delay_ms`` behind the newest,
    and are then used in order, after the last ``preceding`` of their user, which
    ``folder/last`` keeps.  Clicks that come later still go to ``folder/late``."""
    names = "seq long, user_name string, ts_ms long"
    second = floor_to("ts_ms", 1000)
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).where(F.col("ts_ms").isNotNull()) \
        .select("seq", "user_name", "ts_ms", F.col("ts_ms").alias("newest_ms"))
    closed = lambda time: second + 1000 <= time

    def average(ready: DataFrame, before: int | None, batch_id: int) -> dict[str, DataFrame]:
        late = F.lit(False) if before is None else closed(before)
        known = spark.createDataFrame([], names) if batch_id < 0 else spark.read.schema(names).parquet(f"{folder}/last/batch={batch_id - 1}")
        rows = known.withColumn("new", F.lit(False)).unionByName(ready.where(~late).drop("newest_ms").withColumn("new", F.lit(True))) \
            .withColumn("et_s", second)
        averages = moving_average(rows, "user_name", ["et_s", "seq"], "ts_ms", preceding, "et_s", name="avg_ts")
        last = rank_within(rows, ["user_name"], [F.col("et_s").desc(), F.col("seq").desc()], preceding)
        return {"averages": averages.where("new").select("seq", "user_name", "avg_ts"),
                "last": last.select("seq", "user_name", "ts_ms"), "late": ready.where(late).drop("newest_ms")}

    close_groups(spark, clicks, folder, checkpoint, names + ", newest_ms long",
                 merge=lambda held, batch: held.unionByName(batch), closed=closed, give=average,
                 delay_ms=delay_ms, end_of_input=end_of_input, name="moving_average", timeout_s=timeout_s)
    return spark.read.parquet(f"{folder}/averages").select("seq", "user_name", "avg_ts")


def history_join_stream(spark: SparkSession, source: str, folder: str,
                        checkpoint: str, files_per_trigger: int | None = None,
                        timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Every app payment paired with every provider notice of its order,
    whatever their times, as a stream-stream inner join: ``order_id,
    app_seq, provider_seq, app_ts_ms, provider_ts_ms, status``.

    With no time bound in the condition, both sides stay in the join state
    for good, and so does the de-duplicating state of their identities; the
    state grows with the input.  Use it only where orders are few or short
    lived, and prefer :func:`interval_join_stream` where a bound exists."""
    a = stream_table(spark, source, "app_payments", files_per_trigger) \
        .dropDuplicates(["order_id"]).select(
            F.col("order_id").alias("a_order"), F.col("seq").alias("app_seq"),
            F.col("ts_ms").alias("app_ts_ms"))
    p = stream_table(spark, source, "provider_payments", files_per_trigger) \
        .dropDuplicates(["seq"]).select(
            F.col("order_id").alias("p_order"), F.col("seq").alias("provider_seq"),
            F.col("ts_ms").alias("provider_ts_ms"), "status")
    pairs = a.join(p, F.col("a_order") == F.col("p_order"), "inner").select(
        F.col("a_order").alias("order_id"), "app_seq", "provider_seq",
        "app_ts_ms", "provider_ts_ms", "status")
    append_to_folder(pairs, folder, checkpoint, name="history_join", timeout_s=timeout_s)
    return spark.read.parquet(folder).select(
        "order_id", "app_seq", "provider_seq", "app_ts_ms", "provider_ts_ms", "status")


def union_click_streams(spark: SparkSession, source: str, folder: str,
                        checkpoint: str, click_delay_ms: int = 2_000,
                        line_delay_ms: int = 5_000,
                        files_per_trigger: int | None = None,
                        timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """The click table and the parsed text feed as one stream, duplicates
    between them kept: ``source, id, user_name, url, ts_ms``.

    Each input declares a watermark behind its own event time; the
    union's watermark, which later windows would use, is the smaller of the
    two (Spark's default ``min`` policy), so the slower feed holds it back.
    Re-deliveries within the click table are dropped on ``seq``, and since
    clicks without a time are kept, that state is not evicted by time.  They
    are dropped before the watermark is declared, so no click is late."""
    a = (stream_table(spark, source, "click_log", files_per_trigger)
         .dropDuplicates(["seq"])
         .withColumn("et", et_millis("ts_ms")).withWatermark("et", f"{int(click_delay_ms)} milliseconds")
         .select(F.lit("click_log").alias("source"), F.col("seq").alias("id"),
                 "user_name", "url", "ts_ms"))
    lines = parse_click_lines(stream_table(spark, source, "click_lines", files_per_trigger))
    b = (lines.where("ok").withColumn("et", et_millis("ts_ms"))
         .withWatermark("et", f"{int(line_delay_ms)} milliseconds")
         .select(F.lit("click_lines").alias("source"), F.col("line_id").alias("id"),
                 "user_name", "url", "ts_ms"))
    append_to_folder(a.unionByName(b), folder, checkpoint, name="union_streams",
                     timeout_s=timeout_s)
    return spark.read.parquet(folder).select("source", "id", "user_name", "url", "ts_ms")


def payment_reconcile_stream(spark: SparkSession, source: str, folder: str,
                             checkpoint: str, app_wait: int = 5000,
                             provider_wait: int = 0, *, delay_ms: int, end_of_input: bool = False,
                             files_per_trigger: int | None = None,
                             timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """App payments reconciled with provider notices per order as they
    arrive: ``order_id, outcome, app_ts_ms, provider_ts_ms``, with the
    outcomes of the batch :func:`clickweave.plans.payments.payment_reconcile`.

    An order waits until no row that could change its outcome is expected,
    ``delay_ms`` behind the newest time of both feeds, or until ``end_of_input``.
    It is then written and freed.  A side counts once: what comes for it after
    that is told apart by the outcomes already written, whose order ids each
    micro-batch reads."""
    use_utc(spark)

    def side(name: str, own: str, other: str) -> DataFrame:
        # Rows without an order id are kept apart per side, as a join never pairs them.
        return stream_table(spark, source, name, files_per_trigger).where(F.col("ts_ms").isNotNull()).select(
            "order_id", F.when(F.col("order_id").isNull(), F.lit(name)).alias("lane"),
            F.col("ts_ms").alias(own), F.lit(None).cast("long").alias(other), F.col("ts_ms").alias("newest_ms"))

    order = ["order_id", "lane"]
    app, provider = F.col("app_ts_ms"), F.col("provider_ts_ms")
    schema = "order_id string, lane string, app_ts_ms long, provider_ts_ms long"
    folders = f"{folder}/outcomes"

    def merge(held: DataFrame, batch: DataFrame) -> DataFrame:
        return held.unionByName(batch).groupBy(*order).agg(
            F.min("app_ts_ms").alias("app_ts_ms"), F.min("provider_ts_ms").alias("provider_ts_ms"), F.max("newest_ms").alias("newest_ms"))

    def closed(time: int):
        return F.greatest(app + F.when(provider.isNull(), app_wait).otherwise(0),
                          provider + F.when(app.isNull(), provider_wait).otherwise(0)) < time

    def give(orders: DataFrame, before: int | None, batch_id: int) -> dict[str, DataFrame]:
        if batch_id > 0:
            same = F.col("o.order_id").eqNullSafe(F.col("w.order_id")) & F.col("o.lane").eqNullSafe(F.col("w.lane"))
            written = spark.read.schema(schema + ", batch int").parquet(folders).where(F.col("batch") < batch_id).alias("w") \
                .join(orders.alias("o"), same, "left_semi").groupBy(*order) \
                .agg(F.count("app_ts_ms").alias("apps"), F.count("provider_ts_ms").alias("providers"))
            fresh = lambda ts, times: F.when(F.coalesce(F.col(times), F.lit(0)) == 0, F.col(ts)).alias(ts)
            orders = orders.alias("o").join(written.alias("w"), same, "left") \
                .select("o.order_id", "o.lane", fresh("app_ts_ms", "apps"), fresh("provider_ts_ms", "providers"))
        row = lambda outcome, a, p: F.struct(F.lit(outcome).alias("outcome"), a.alias("app_ts_ms"), p.alias("provider_ts_ms"))
        none = F.lit(None).cast("long")
        matched = F.coalesce(provider.between(app - provider_wait, app + app_wait), F.lit(False))
        rows = F.when(matched, F.array(row("matched", app, provider))).otherwise(F.filter(
            F.array(row("app_only", app, none), row("provider_only", none, provider)),
            lambda x: x["app_ts_ms"].isNotNull() | x["provider_ts_ms"].isNotNull()))
        return {"outcomes": orders.select(*order, F.explode(rows).alias("row")).select(*order, "row.*")}

    feeds = side("app_payments", "app_ts_ms", "provider_ts_ms").unionByName(side("provider_payments", "provider_ts_ms", "app_ts_ms"))
    close_groups(spark, feeds, folder, checkpoint, schema + ", newest_ms long", merge=merge, closed=closed, give=give,
                 delay_ms=delay_ms, end_of_input=end_of_input, name="payment_reconcile", timeout_s=timeout_s)
    return spark.read.parquet(folders).select("order_id", "outcome", "app_ts_ms", "provider_ts_ms")


ACTION_PAIR_OUT = "user_name string, seq long, prev_action string, action string"
ACTION_PAIR_STATE = "last_seq long, last_action string"


def _pair_with_previous(key: tuple, batches: Iterator[pd.DataFrame],
                        state: GroupState) -> Iterator[pd.DataFrame]:
    """One user's new actions of a micro-batch, each with the action before
    it; the user's last action is carried in state to the next batch.  A
    seq at or below the last one seen is a re-delivery and is skipped."""
    last_seq, last_action = state.get if state.exists else (None, None)
    rows = pd.concat(list(batches), ignore_index=True) \
        .drop_duplicates("seq").sort_values("seq")
    if last_seq is not None:
        rows = rows[rows["seq"] > last_seq]
    if rows.empty:
        return
    prev = rows["action"].shift(1).astype(object)
    prev.iloc[0] = last_action
    state.update((int(rows["seq"].iloc[-1]), rows["action"].iloc[-1]))
    yield pd.DataFrame({"user_name": key[0], "seq": rows["seq"].astype("int64").to_numpy(),
                        "prev_action": prev.to_numpy(), "action": rows["action"].to_numpy()})


def behavior_pattern_stream(spark: SparkSession, source: str, folder: str,
                            checkpoint: str, files_per_trigger: int | None = None,
                            timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Users whose previous and current action equal the rule in force, as
    actions arrive: ``user_name, seq, action1, action2``.

    Keyed state holds each user's last action, so every new action leaves
    its micro-batch paired with the one before it.  Each micro-batch then
    joins its pairs with the rules as they stand when it runs, read from
    ``source/action_rules.parquet``, so a rule that lands applies from the
    next batch on.  Actions must arrive in seq order per user."""
    acts = stream_table(spark, source, "action_log", files_per_trigger) \
        .where(F.col("user_name").isNotNull()).select("seq", "user_name", "action")
    pairs = acts.groupBy("user_name").applyInPandasWithState(
        _pair_with_previous, ACTION_PAIR_OUT, ACTION_PAIR_STATE, "append",
        GroupStateTimeout.NoTimeout)

    def match(batch: DataFrame, batch_id: int) -> None:
        rules = read_table(spark, source, "action_rules")
        match_rules(batch, rules).write.mode("overwrite") \
            .parquet(f"{folder}/batch={batch_id}")

    query = (pairs.writeStream.outputMode("append").foreachBatch(match)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .queryName("behavior_pattern").start())
    await_done(query, timeout_s)
    return spark.read.parquet(folder).select("user_name", "seq", "action1", "action2")
