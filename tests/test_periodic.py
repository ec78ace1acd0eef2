"""The periodic click total against a direct walk over each user's sorted
click times, on a table built here with long bursts, gaps, re-deliveries
and null fields."""

import os
import random
import tempfile

from clickweave.plans.eventtime import periodic_pv
from clickweave.session import work_dir


def _walk(times, interval=10_000):
    times = sorted(times)
    out, fire = [], times[0] + interval
    while True:
        out.append((fire, sum(1 for t in times if t <= fire)))
        later = [t for t in times if t > fire]
        if not later:
            return out
        fire = later[0] + interval


def test_periodic_pv_matches_walk(spark):
    rng = random.Random(7)
    rows, seq = [], 0

    def add(user, ts):
        nonlocal seq
        seq += 1
        rows.append((seq, user, "/home", ts))

    # the worked example: firings (13000, 6), (25000, 8), (36000, 9)
    for t in [3000, 3000, 4000, 5000, 8000, 13000, 15000, 16000, 26000]:
        add("ex", t)
    # one burst of 400 clicks every 3 s: a single long run between seeds
    for i in range(400):
        add("burst", 1_000_000 + 3000 * i)
    # bursts split by long pauses, with clicks at equal times
    t = 0
    for _ in range(300):
        t += rng.choice([1, 500, 2000, 9999, 10_000, 10_001, 60_000])
        for _ in range(rng.choice([1, 1, 2])):
            add("mixed", t)
    add(None, 5000)
    add("nots", None)
    rows.append(rows[3])          # a re-delivered click repeats its seq
    folder = tempfile.mkdtemp(prefix="periodic-")
    df = spark.createDataFrame(rows, "seq long, user_name string, url string, ts_ms long")
    df.write.parquet(os.path.join(folder, "click_log.parquet"))

    got = sorted(tuple(r) for r in periodic_pv(spark, folder).collect())
    by_user = {}
    for s, u, _, ts in {r[0]: r for r in rows}.values():
        if u is not None and ts is not None:
            by_user.setdefault(u, []).append(ts)
    want = sorted((u, f, n) for u, ts in by_user.items() for f, n in _walk(ts))
    assert [g for g in got if g[0] == "ex"] == [("ex", 13000, 6), ("ex", 25000, 8), ("ex", 36000, 9)]
    assert got == want


def test_a_long_run_of_clicks_is_written_once(spark):
    """However many firings follow from one another, within a span and over many."""
    times = [7 * i * (1 + i % 5) + 3_599_000 for i in range(0, 60_000, 40)]
    folder = tempfile.mkdtemp(prefix="periodic-")
    spark.createDataFrame([(i, "bot", "/home", t) for i, t in enumerate(times)], "seq long, user_name string, url string, ts_ms long") \
        .write.parquet(os.path.join(folder, "click_log.parquet"))
    kept = work_dir(spark)
    before = set(os.listdir(kept)) if os.path.exists(kept) else set()
    for interval in (1_000, 37):
        got = sorted((r.fire_ms, r.total) for r in periodic_pv(spark, folder, interval).collect())
        assert got == _walk(times, interval)
    written = set(os.listdir(kept)) - before
    assert len(written) == 2
