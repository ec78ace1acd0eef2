"""The blockwise scans equal a brute-force per-key scan, also when a key
spans many blocks (tiny blocks are forced here)."""

import random

import pandas as pd
from pyspark.sql import functions as F

from clickweave.operators import aggregates, ranking
from clickweave.operators.scan import block_of, keyed_prefix, keyed_previous, previous_value
from clickweave.operators.windows import session_count


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None, "Hot", "c "]
    return [(i * 7 + rnd.randint(0, 3) * 0, rnd.choice(keys),
              rnd.choice([None, rnd.randint(0, 50)])) for i in range(n)]


def _df(spark):
    return spark.createDataFrame(_rows(), "seq long, k string, v long")


def test_prefix_sum_max_with_tiny_blocks(spark):
    df = _df(spark)
    block = block_of(df, "seq", rows_per_block=17)
    assert block is not None
    got = keyed_prefix(df, ["k"], ["seq"], block, {
        "n": (F.lit(1).cast("long"), "sum"), "m": (F.col("v"), "max")})
    got = {r.seq: (r.n, r.m) for r in got.collect()}
    pdf = pd.DataFrame(_rows(), columns=["seq", "k", "v"]).sort_values("seq")
    pdf["kk"] = pdf["k"].fillna("\0null")
    for _, g in pdf.groupby("kk"):
        n, m = 0, None
        for r in g.itertuples():
            n += 1
            if r.v == r.v and r.v is not None:
                m = r.v if m is None else max(m, r.v)
            assert got[r.seq] == (n, None if m is None else int(m))


def test_exclusive_global_max(spark):
    df = _df(spark).where("v IS NOT NULL")
    block = block_of(df, "seq", rows_per_block=11)
    got = keyed_prefix(df, [], ["seq"], block, {"m": (F.col("v"), "max")}, inclusive=False)
    got = {r.seq: r.m for r in got.collect()}
    best = None
    for seq, _, v in sorted(r for r in _rows() if r[2] is not None):
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_previous_values_cross_blocks(spark):
    df = _df(spark)
    block = block_of(df, "seq", rows_per_block=13)
    got = keyed_previous(df, ["k"], ["seq"], block, F.col("v"), 3, "p")
    got = {r.seq: [x["v"] for x in r.p] for r in got.collect()}
    hist = {}
    for seq, k, v in sorted(_rows()):
        h = hist.setdefault(k, [])
        assert got[seq] == h[-3:]
        h.append(v)


def test_moving_average_and_running_word_count_blocks(spark):
    df = spark.createDataFrame([(i, "u" if i % 3 else "w", 1000 * (i % 7)) for i in range(60)],
                               "seq long, user_name string, ts_ms long")
    got = ranking.moving_average(df, "user_name", ["seq"], "ts_ms", 3, "seq",
                                 rows_per_block=5, name="avg")
    got = {r.seq: r.avg for r in got.collect()}
    hist = {}
    for i in range(60):
        h = hist.setdefault("u" if i % 3 else "w", [])
        h.append(1000 * (i % 7))
        assert got[i] == sum(h[-4:]) // len(h[-4:])
    # made-up lines, with a repeated line and blank ones
    lines = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["a b", "", "  ", "b  a", "a b", " a"] * 5)],
        "line_id long, line string")
    wc = aggregates.running_word_count(lines, rows_per_block=4)
    seen, want = {}, {}
    for i, t in enumerate(["a b", "", "  ", "b  a", "a b", " a"] * 5):
        toks = t.rstrip(" ").split(" ") if (t == "" or t.strip(" ")) else []
        for p, w in enumerate(toks, start=1):
            seen[w] = seen.get(w, 0) + 1
            want[(i, p)] = (w, seen[w])
    assert {(r.line_id, r.pos): (r.word, r.cnt) for r in wc.collect()} == want


def test_session_count_blocks(spark):
    times = [0, 5, 10, 21, 30, 30, 100, 111, 120]
    df = spark.createDataFrame([(i, "u", t) for i, t in enumerate(times)],
                               "seq long, user_name string, ts_ms long")
    got = session_count(df, "user_name", 10, rows_per_block=2)
    got = sorted((r.session_start_ms, r.session_end_ms, r.cnt) for r in got.collect())
    assert got == [(0, 20, 3), (21, 40, 3), (100, 110, 1), (111, 130, 2)]


def test_blocks_hand_on_without_a_join(spark):
    """So the rows themselves are shuffled once, however many blocks there are."""
    df = spark.createDataFrame([(i % 3, i, i * 7 % 11) for i in range(60)], "k long, seq long, v long")
    block = block_of(df, "seq", rows_per_block=10)
    for got in (keyed_prefix(df, ["k"], ["seq"], block, {"s": (F.col("v"), "sum")}),
                keyed_previous(df, ["k"], ["seq"], block, F.col("v"), 2, "p")):
        assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
