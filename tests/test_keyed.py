"""Keyed user logic sees every row of a key together, even when a key's
rows straddle Arrow batches."""

import pandas as pd

from clickweave.plans.payments import BillCheck, _whole_keys, keyed_process


def test_whole_keys_never_split():
    frame = pd.DataFrame({"k": [None, None, "a", "a", "b", "b", "b", "c"], "v": range(8)})
    batches = [frame.iloc[i:i + 3] for i in range(0, len(frame), 3)]
    seen = {}
    for part in _whole_keys(iter(batches), "k"):
        keys = part["k"].fillna("<null>")
        for k in keys.unique():
            assert k not in seen
            seen[k] = list(part.loc[keys == k, "v"])
    assert seen == {"<null>": [0, 1], "a": [2, 3], "b": [4, 5, 6], "c": [7]}


def test_bill_check_outcomes(spark):
    rows = [("o1", 1000, 1, "app"), ("o1", 3000, 2, "provider"),
            ("o2", 1000, 3, "app"), ("o2", 9000, 4, "provider"),
            ("o3", 2000, 5, "app"), ("o4", 4000, 6, "provider"),
            ("o5", 5000, 7, "app"), ("o5", 4999, 8, "provider"),
            ("o1", 900, 9, "provider"),
            ("o6", 1000, 10, "app"), ("o6", 6000, 11, "provider")]
    df = spark.createDataFrame(rows, "order_id string, ts_ms long, seq long, side string")
    got = sorted(tuple(r) for r in keyed_process(df.repartition(3), "order_id", BillCheck()).collect())
    # o1: the first provider notice (900) comes before the payment, so no match
    assert got == [
        ("o1", "app_only", 1000, None), ("o1", "provider_only", None, 900),
        ("o2", "app_only", 1000, None), ("o2", "provider_only", None, 9000),
        ("o3", "app_only", 2000, None), ("o4", "provider_only", None, 4000),
        ("o5", "app_only", 5000, None), ("o5", "provider_only", None, 4999),
        ("o6", "matched", 1000, 6000)]
