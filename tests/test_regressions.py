"""Hand-written rows for edge cases that the given tables hold rarely or not at all."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clickweave.functions.time import format_event_time
from clickweave.operators.joins import pattern_match
from clickweave.operators.scan import block_of
from clickweave.plans.windowed import url_view_count


def test_an_action_at_the_arrival_of_a_rule_follows_the_rule_before(spark):
    actions = spark.createDataFrame([(2, "a", "login"), (5, "a", "pay"), (6, "b", "login"), (7, "b", "pay")],
                                    "seq long, user_name string, action string")
    rules = spark.createDataFrame([(1, "login", "pay"), (5, "login", "order")], "rule_seq long, action1 string, action2 string")
    assert [r.seq for r in pattern_match(actions, rules).collect()] == [5]


def test_times_at_the_limits_are_formatted(spark):
    times = {0: "1970-01-01 00:00:00.0", -1: "1969-12-31 23:59:59.999", 2**63 - 1: "292278994-08-17 07:12:55.807",
             253402300800000: "10000-01-01 00:00:00.0"}
    df = spark.createDataFrame([(t,) for t in [*times, -2**63]], "t long")
    got = {r.t: r.s for r in df.select("t", format_event_time("t").alias("s")).collect()}
    assert {t: got[t] for t in times} == times and got[-2**63]


def test_stray_values_do_not_swell_blocks(spark):
    values = [0, 10**15] + [10**12 + 7 * i for i in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "t long")
    for target in (1000, 200):
        block = block_of(df, "t", target)
        sizes = [r["count"] for r in df.groupBy(block.alias("b")).count().collect()]
        assert max(sizes) <= 2 * target + 2
        ordered = [r.b for r in df.select("t", block.alias("b")).orderBy("t").collect()]
        assert ordered == sorted(ordered)
    assert block_of(df, "t") is None


def test_distinct_clicks_need_no_sort(spark):
    schema = "seq long, user_name string, url string, ts_ms long, ingest_ts timestamp"
    base = tempfile.mkdtemp(prefix="plan-")
    spark.createDataFrame([(1, "a", "/x", 1, None), (1, "a", "/x", 1, None)], schema).write.parquet(f"{base}/click_log.parquet")
    out = url_view_count(spark, base)
    plan = out._jdf.queryExecution().toString()
    assert "Sort [" not in plan and "IsNotNull(url)" in plan.split("PushedFilters")[1]
    assert out.first().cnt == 1
