"""The late-data stream emits what the batch jobs count, and keeps what they
call too late, however the input is cut and wherever the stream stops."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from clickweave.plans import eventtime
from clickweave.sources.tables import read_table, table_path
from clickweave.streaming import late
from clickweave.streaming.late import late_click_events_stream, late_url_count_stream
from support import assert_same, data_dir, duck, run_in_two, spark_rows

KEY = ["url", "window_start_ms", "window_end_ms"]


def _land(lines, source):
    lines.coalesce(1).write.mode("append").parquet(table_path(source, "click_lines"))
    time.sleep(0.05)


def _folders():
    work = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    return [os.path.join(work, x) for x in ("src", "out", "ckpt")]


def test_late_counts_and_late_rows_equal_the_batch_jobs_after_a_restart(spark):
    base = data_dir("sf0.001")
    con = duck(base)
    source, out, checkpoint = _folders()
    lines = read_table(spark, base, "click_lines")
    low, high = lines.agg(F.min("line_id"), F.max("line_id")).first()
    step = (high - low) // 6 + 1
    for i in range(6):
        start = low + i * step
        _land(lines.where((F.col("line_id") >= start) & (F.col("line_id") < start + step)), source)
        if i == 2:  # stops here, closing its windows too early, and is started again below
            late_url_count_stream(spark, source, out, checkpoint, end_of_input=True, files_per_trigger=1)
    emitted = late_url_count_stream(spark, source, out, checkpoint, end_of_input=True, files_per_trigger=1)
    newest = emitted.groupBy(*KEY).agg(F.max("cnt").alias("cnt"), F.count("late_id").alias("late_updates"))
    assert_same(newest, con, eventtime.LATE_URL_COUNT_SQL)
    late = spark.read.parquet(f"{out}/late").select("line_id", "user_name", "url", "ts_ms")
    assert con.execute(f"SELECT count(*) FROM ({eventtime.LATE_SIDE_OUTPUT_SQL})").fetchone()[0] > 0
    assert_same(late, con, eventtime.LATE_SIDE_OUTPUT_SQL)
    # One emission at the close, unless all clicks were late, and one for each late click.
    assert emitted.count() == emitted.distinct().count()


def test_each_late_click_emits_a_new_count(spark):
    # made-up lines: two clicks in the first window, its close, two late clicks,
    # a line that does not parse, and one click after the window has expired
    source, out, checkpoint = _folders()
    rows = [["a, /x, 1000", "b, /x, 2000"], ["a, /y, 12001"], ["c, /x, 3000", "broken"], ["d, /x, 4000", "a, /y, 90000"],
            ["e, /x, 5000"]]
    number = 0
    for part in rows:
        _land(spark.createDataFrame([(number + i, line) for i, line in enumerate(part)], "line_id long, line string"), source)
        number += len(part)
    got = late_url_count_stream(spark, source, out, checkpoint, files_per_trigger=1).collect()
    assert sorted((r.url, r.window_start_ms, r.emission, r.cnt, r.late_id) for r in got) == \
        [("/x", 0, 1, 2, None), ("/x", 0, 2, 3, 3), ("/x", 0, 3, 4, 5), ("/y", 10_000, 1, 1, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/late").drop("batch").collect()] == [(7, "e", "/x", 5000)]


def lateness_by_hand(rows):
    """The events of (seq, url, time) rows, click by click."""
    found, on_time, late, newest = [], {}, {}, None
    for seq, url, ts in sorted(rows):
        start = ts // 10_000 * 10_000
        window = (url, start, start + 10_000)
        behind = -1 if newest is None else newest - 2_001 - (start + 9_999)
        if newest is None or behind < 0:
            on_time[window] = on_time.get(window, 0) + 1
        elif behind < 60_000:
            late[window] = late.get(window, 0) + 1
            found.append(("update", *window, on_time.get(window, 0) + late[window], seq))
        else:
            found.append(("too_late", *window, None, seq))
        newest = ts if newest is None else max(newest, ts)
    return found + [("close", *window, n, None) for window, n in on_time.items()]


def test_click_events(spark):
    base = data_dir("odd")
    rows = read_table(spark, base, "click_log").where("url is not null and ts_ms is not null").select("seq", "url", "ts_ms").distinct()
    want = lateness_by_hand(map(tuple, rows.collect()))
    assert {x[0] for x in want} == {"close", "update", "too_late"}
    got = run_in_two(spark, base, late_click_events_stream, [("click_log", "seq")], last={"end_of_input": True})
    assert spark_rows(got) == sorted(want, key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_many_tasks_judge_the_clicks_of_one_micro_batch(spark, monkeypatch):
    monkeypatch.setattr(late, "CLICKS_PER_BLOCK", 50)
    blocks, scan = [], eventtime.keyed_prefix
    monkeypatch.setattr(eventtime, "keyed_prefix", lambda df, keys, order, block, *a, **k: blocks.append(
        df.select(block).distinct().count()) or scan(df, keys, order, block, *a, **k))
    source, out, checkpoint = _folders()
    rows = [(i, f"/{i % 7}", i * 400 - i * i * 37 % 90_000 + 90_000) for i in range(600)]
    spark.createDataFrame(rows, "seq long, url string, ts_ms long").write.parquet(table_path(source, "click_log"))
    got = late_click_events_stream(spark, source, out, checkpoint, end_of_input=True)
    assert spark_rows(got) == sorted(lateness_by_hand(rows), key=lambda r: tuple((x is None, repr(x)) for x in r))
    assert len(blocks) == 1 and blocks[0] >= 12
