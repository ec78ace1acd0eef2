"""Jobs whose output is not fixed, checked by their laws against exact
brute-force answers on the odd table copy."""

import pandas as pd
from pyspark.sql import functions as F

from clickweave.plans import eventtime, feeds, reports
from support import data_dir, duck


def test_approx_uv_within_bound(spark):
    base = data_dir("odd")
    got = {r.window_start_ms: r.uv_approx for r in reports.approx_window_uv(spark, base).collect()}
    exact = dict(duck(base).execute("""
        SELECT (ts_ms // 3600000) * 3600000, count(DISTINCT user_name) FROM click_log
        WHERE ts_ms IS NOT NULL AND user_name IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for w, n in exact.items():
        assert abs(got[w] - n) <= max(2, 0.05 * n)


def test_delay_quantiles_rank_error(spark):
    base = data_dir("odd")
    got = reports.approx_arrival_delay_quantiles(spark, base).collect()
    d = duck(base).execute("""
        SELECT (epoch_us(ingest_ts) // 1000 // 3600000) * 3600000 AS h,
               epoch_us(ingest_ts) // 1000 - ts_ms AS d
        FROM (SELECT DISTINCT seq, ts_ms, ingest_ts FROM click_log WHERE ts_ms IS NOT NULL)""").df()
    groups = {h: sorted(g["d"]) for h, g in d.groupby("h")}
    for r in got:
        vals = groups[r.hour_start_ms]
        assert r.n == len(vals) and r.max_ms == vals[-1]
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


def test_round_robin_sizes(spark):
    base = data_dir("odd")
    out = feeds.repartition_even(spark, base, partitions=4)
    sizes = [r["count"] for r in out.groupBy("part").count().collect()]
    total = spark.read.parquet(f"{base}/click_log.parquet").count()
    assert sum(sizes) == total and max(sizes) - min(sizes) <= 1
    parts = out.select("part").distinct().collect()
    assert {r.part for r in parts} <= {0, 1, 2, 3}


def test_rule_partitions_hold_rows(spark):
    out = feeds.repartition_by_rule(spark, data_dir("odd"))
    assert out.where(F.col("part") != F.pmod("ts_ms", F.lit(2))).count() == 0


def test_task_index_in_range(spark):
    df = feeds.map_with_setup(spark, data_dir("odd"))
    n = df.rdd.getNumPartitions()
    pdf = df.toPandas()
    assert pdf["task_index"].between(0, n - 1).all()
    assert pdf["seq"].is_unique


def test_row_time_watermark_laws(spark):
    base = data_dir("odd")
    rt = eventtime.row_time_context(spark, base).toPandas().sort_values("seq")
    wb = eventtime.watermark_bounded(spark, base, delay=0).toPandas().sort_values("seq")
    m = pd.merge(rt, wb, on="seq", suffixes=("", "_b"))
    ok = m["watermark_ms"].isna() | (m["watermark_ms"] <= m["watermark_ms_b"])
    assert ok.all()
    w = rt["watermark_ms"].dropna()
    assert (w.diff().dropna() >= 0).all()
