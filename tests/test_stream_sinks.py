"""Stream sinks that stop halfway and are started again store what the batch
jobs give."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from clickweave.sources.tables import read_table, table_path
from clickweave.streaming import jobs, sinks
from support import assert_same, data_dir, duck, spark_rows

PARTS = 4


def _folders():
    work = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    return [os.path.join(work, x) for x in ("src", "out", "ckpt")]


def _restarted(spark, job, base, **options):
    """The job's result after a stop halfway; files land in seq order."""
    source, out, checkpoint = _folders()
    clicks = read_table(spark, base, "click_log")
    low, high = clicks.agg(F.min("seq"), F.max("seq")).first()
    step = (high - low) // PARTS + 1
    for i in range(PARTS):
        start = low + i * step
        clicks.where((F.col("seq") >= start) & (F.col("seq") < start + step)).coalesce(1) \
            .write.mode("append").parquet(table_path(source, "click_log"))
        time.sleep(0.05)
        if i == PARTS // 2:
            assert not job(spark, source, out, checkpoint, files_per_trigger=1, **options).isEmpty()
    return job(spark, source, out, checkpoint, files_per_trigger=1, **options)


def _land(spark, source, seqs):
    rows = spark.createDataFrame([(s, "u", "/x", s) for s in seqs], "seq long, user_name string, url string, ts_ms long")
    rows.withColumn("ingest_ts", F.timestamp_seconds("seq")).coalesce(1).write.mode("append") \
        .parquet(table_path(source, "click_log"))
    time.sleep(0.05)


def test_only_full_groups_are_written_before_the_end_of_input(spark):
    # made-up clicks: a group and a half, the rest of the second group, and one repeated click
    source, out, checkpoint = _folders()
    written = lambda **x: [(r[0], r[4]) for r in spark_rows(
        sinks.buffered_groups_stream(spark, source, out, checkpoint, group_rows=4, **x))]
    _land(spark, source, range(1, 7))
    assert written() == [(1, 0), (2, 0), (3, 0), (4, 0)]
    assert written(end_of_input=True)[4:] == [(5, 1), (6, 1)]
    _land(spark, source, [6, 7, 8])
    assert written() == [(i, (i - 1) // 4) for i in range(1, 9)]
    _land(spark, source, [9])
    assert written(end_of_input=True) == [(i, (i - 1) // 4) for i in range(1, 10)]


def test_clicks_of_files_that_land_out_of_order_are_counted(spark):
    source, out, checkpoint = _folders()
    for seqs in ([5, 6], [1, 2, 6]):
        _land(spark, source, seqs)
    got = jobs.running_count_stream(spark, source, out, checkpoint, files_per_trigger=1)
    assert spark_rows(got.select("seq", "cnt")) == [(1, 3), (2, 4), (5, 1), (6, 2)]
