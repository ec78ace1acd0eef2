"""Expression helpers against hand-checked values and Python references."""

import csv
from clickweave.functions.time import format_event_time


def test_event_time_format(spark):
    df = spark.createDataFrame([(1500,), (1000,), (1748822477031,), (1748822477030,)], "t long")
    got = [r.f for r in df.select(format_event_time("t").alias("f")).collect()]
    assert got == ["1970-01-01 00:00:01.5", "1970-01-01 00:00:01.0",
                   "2025-06-02 00:01:17.031", "2025-06-02 00:01:17.03"]
