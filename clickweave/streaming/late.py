"""Window counts that late rows correct, with an output for rows too late.

Spark drops rows behind a stream's watermark, and its watermark moves once
per micro-batch.  Here every row is judged by the rows before it, as in the
batch job, so nothing is dropped: a row counts on time, corrects a count that
was already emitted, or goes to the late output.

Each micro-batch merges its counts into those of the windows that can still
change and writes them to ``open/batch=<id>``.  The next one starts from
there, and a replayed one from the same rows as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.operators.windows import with_window
from clickweave.plans.eventtime import classify_lateness
from clickweave.plans.tables import parse_click_lines
from clickweave.sources.tables import stream_table
from clickweave.streaming.jobs import arrived_click_stream
from clickweave.streaming.runner import DEFAULT_TIMEOUT_S, await_done, held_rows

WINDOW = ["url", "window_start_ms", "window_end_ms"]
#: Counts of a window, how many of its late rows were emitted before this
#: micro-batch, and its newest time.
OPEN_WINDOWS = ("url string, window_start_ms long, window_end_ms long, on_time long, "
                "late long, late_before long, newest_ms long")

#: Clicks that one task judges.  A micro-batch waits for its slowest task, so
#: these are fewer than in a batch job's scan.
CLICKS_PER_BLOCK = 250_000

EMITTED = [*WINDOW, "emission", "cnt", "late_id"]


def _closed(windows: DataFrame, before: int | None, after: int | None) -> DataFrame:
    """The first emission of every window that closes as the watermark moves
    from ``before`` to ``after``."""
    last = F.col("window_end_ms") - 1
    closes = (F.col("on_time") > 0) & (last <= F.lit(after).cast("long"))
    if before is not None:
        closes = closes & (last > before)
    return windows.where(closes).select(*WINDOW, F.lit(1).cast("long").alias("emission"), F.col("on_time").alias("cnt"),
                                        F.lit(None).cast("long").alias("late_id"))


def _corrected(windows: DataFrame, late: DataFrame) -> DataFrame:
    """An emission for each of the ``late`` clicks (``late_id``).  All on-time
    clicks of a window precede its late ones, so the n-th late click makes the
    count ``on_time + n``."""
    nth = F.row_number().over(Window.partitionBy(*WINDOW).orderBy("late_id")) + F.col("late_before")
    return late.join(windows, WINDOW).select(*WINDOW, ((F.col("on_time") > 0).cast("long") + nth).alias("emission"),
                                             (F.col("on_time") + nth).alias("cnt"), "late_id")


def late_url_count_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                          size: int = 10_000, delay: int = 2_000, lateness: int = 60_000,
                          end_of_input: bool = False, files_per_trigger: int | None = None,
                          timeout_s: int | None = DEFAULT_TIMEOUT_S, table: str = "click_lines") -> DataFrame:
    """Clicks per url and tumbling window, emitted when the window closes and
    again for each late click: ``url, window_start_ms, window_end_ms, emission,
    cnt, late_id``.  A window's emissions are numbered from 1; ``late_id`` is the
    late click's id, null when the window closes.

    ``table`` is ``click_lines``, the text feed with its ``line_id``, or a click
    table with its ``seq``, where a click counts once.

    A window closes when the watermark, ``delay`` behind the newest time,
    reaches its end, and takes late clicks for another ``lateness`` ms.  Clicks
    after that go unchanged to ``folder/late``; emissions go to
    ``folder/counts``.  Files must land in the order of the ids.

    ``end_of_input`` also emits the windows that are still open.  If more input
    comes later, it replaces these early counts."""
    text = table == "click_lines"
    order = "line_id" if text else "seq"
    feed = stream_table(spark, source, table, files_per_trigger) if text \
        else arrived_click_stream(spark, source, files_per_trigger=files_per_trigger, table=table)

    def at(part: str, batch_id: int) -> str:
        return f"{folder}/{part}/batch={batch_id}"

    def watermark(newest: int | None) -> int | None:
        return None if newest is None else newest - delay - 1

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = held_rows(session, f"{folder}/open", batch_id, OPEN_WINDOWS)
        # The window of the newest click is always open.
        newest = held.agg(F.max("newest_ms")).first()[0]
        before = watermark(newest)
        rows = parse_click_lines(batch).where("ok") if text else batch.where("url is not null and ts_ms is not null")
        clicks = rows.select(order, "user_name", "url", "ts_ms").persist()
        judged = classify_lateness(clicks, order, size, delay, lateness, newest=newest,
                                   rows_per_block=CLICKS_PER_BLOCK).persist()
        judged.where("lateness = 'too_late'").select(order, "user_name", "url", "ts_ms") \
            .write.mode("overwrite").parquet(at("late", batch_id))

        new = judged.where("lateness <> 'too_late'").select(
            *WINDOW, (F.col("lateness") == "on_time").cast("long").alias("on_time"),
            (F.col("lateness") == "late_update").cast("long").alias("late"),
            F.lit(0).cast("long").alias("late_before"), F.col("ts_ms").alias("newest_ms"))
        if before is not None:
            held = held.where(F.col("window_end_ms") - 1 + lateness > before)
        held.withColumn("late_before", F.col("late")).unionByName(new).groupBy(*WINDOW).agg(
            *[F.sum(c).alias(c) for c in ("on_time", "late", "late_before")], F.max("newest_ms").alias("newest_ms")) \
            .write.mode("overwrite").parquet(at("open", batch_id))

        windows = session.read.schema(OPEN_WINDOWS).parquet(at("open", batch_id))
        after = watermark(windows.agg(F.max("newest_ms")).first()[0])
        late = judged.where("lateness = 'late_update'").select(*WINDOW, F.col(order).alias("late_id"))
        _closed(windows, before, after).unionByName(_corrected(windows, late)).write.mode("overwrite").parquet(at("counts", batch_id))
        judged.unpersist()
        clicks.unpersist()

    query = (feed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName("late_url_count").start())
    await_done(query, timeout_s)
    if end_of_input:
        last = spark.read.parquet(f"{folder}/open").agg(F.max("batch")).first()[0]
        windows = spark.read.schema(OPEN_WINDOWS).parquet(at("open", last))
        newest = windows.agg(F.max("newest_ms")).first()[0]
        # The next micro-batch writes to the same place.
        _closed(windows, watermark(newest), 2**63 - 1).write.mode("overwrite").parquet(at("counts", last + 1))
    return spark.read.parquet(f"{folder}/counts").select(*EMITTED)


def late_click_events_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, table: str = "click_log",
                             size: int = 10_000, **options) -> DataFrame:
    """What :func:`late_url_count_stream` emits for a click table and the clicks
    that came too late, told apart by ``kind`` (``close``, ``update``,
    ``too_late``): ``kind, url, window_start_ms, window_end_ms, cnt, seq``."""
    counts = late_url_count_stream(spark, source, folder, checkpoint, size=size, table=table, **options)
    emitted = counts.select(F.when(F.col("late_id").isNull(), "close").otherwise("update").alias("kind"),
                            *WINDOW, "cnt", F.col("late_id").alias("seq"))
    late = with_window(spark.read.parquet(f"{folder}/late"), size)
    return emitted.unionByName(late.select(F.lit("too_late").alias("kind"), *WINDOW, F.lit(None).cast("long").alias("cnt"), "seq"))
