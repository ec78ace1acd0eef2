"""Keyed logic with state and timers gives the rows of the batch jobs, over
several files and after a restart."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickweave.plans import eventtime, running
from clickweave.streaming import keyed
from support import assert_same, data_dir, duck, run_in_two, spark_rows

CLICKS = [("click_log", "seq")]


@pytest.fixture(scope="module")
def odd():
    base = data_dir("odd")
    return base, duck(base)


def _delay(con, time="ts_ms"):
    """More than any click lags behind an earlier one."""
    return con.execute(f"SELECT 1 + max(newest - t) FROM (SELECT {time} AS t, max({time}) OVER (ORDER BY seq) AS newest "
                       "FROM click_log)").fetchone()[0]


def test_periodic_total(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, keyed.periodic_total_stream, CLICKS, delay_ms=_delay(con), last={"end_of_input": True})
    assert_same(got, con, eventtime.PERIODIC_PV_SQL)


def test_reminders(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, keyed.reminders_stream, CLICKS, delay_ms=_delay(con), last={"end_of_input": True})
    assert_same(got, con, eventtime.EVENT_TIME_TIMER_SQL)


def test_previous_click_while_fresh(spark, odd):
    base, con = odd
    got = run_in_two(spark, base, keyed.fresh_previous_stream, CLICKS, delay_ms=_delay(con, "epoch_ms(ingest_ts)") + 1)
    assert_same(got, con, running.STATE_TTL_SQL)


def test_histories_in_parts(spark, odd):
    base, con = odd
    parts = run_in_two(spark, base, keyed.click_histories_stream, CLICKS, size=20)
    sizes = parts.groupBy("user_name").agg(F.count("*").alias("parts"), F.max("part").alias("last"),
                                           F.sort_array(F.collect_list(F.struct("part", F.size("history").alias("n")))).alias("sizes")).collect()
    # All parts but a user's last are full.
    assert max(r.parts for r in sizes) > 2
    assert all(r.parts == r["last"] and 0 < r.sizes[-1].n <= 20 and all(p.n == 20 for p in r.sizes[:-1]) for r in sizes)
    whole = parts.groupBy("user_name").agg(F.sort_array(F.collect_list(F.struct("part", "history"))).alias("parts")) \
        .select("user_name", F.flatten("parts.history").alias("history"))
    assert_same(whole, con, running.STATE_HISTORY_SQL)


def bursts(rows, gap):
    """Bursts of (seq, user, time) rows, click by click."""
    found = {}
    for seq, user, time in sorted(rows):
        mine = found.setdefault(user, [])
        if not mine or time >= mine[-1][0] + gap:
            mine.append([time, seq, seq, 0])
        mine[-1][2] = seq
        mine[-1][3] += 1
    return sorted((user, i + 1, *b) for user, mine in found.items() for i, b in enumerate(mine))


def test_bursts(spark):
    base = data_dir("odd")
    rows = spark.read.parquet(f"{base}/skewed_clicks.parquet").where("user_name is not null and ts_ms is not null") \
        .select("seq", "user_name", "ts_ms").distinct().collect()
    got = run_in_two(spark, base, keyed.click_bursts_stream, [("skewed_clicks", "seq")])
    assert spark_rows(got) == sorted(bursts(map(tuple, rows), 10_000), key=lambda r: tuple((x is None, repr(x)) for x in r))


class OneState:
    """Stands for the state store, and counts the calls to it."""

    value, calls = None, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_states_of_many_users_are_read_and_written_together():
    """However many users there are, each with a state of its own."""
    store, random, rows, got = OneState(), np.random.default_rng(1), [], {}
    users = keyed.ManyUsers(keyed.Bursts(50), ["seq", "ts_ms"], keyed.Bursts.STATE)
    users.init(store)
    for part in range(2):
        new = [(part * 300 + i, f"user {random.integers(40 + 20 * part)}", int(random.integers(1000))) for i in range(300)]
        rows += new
        frame = pd.DataFrame(new, columns=["seq", "user_name", "ts_ms"]).sample(frac=1, random_state=1)
        for told in users.handleInputRows((0,), iter([frame[:100], frame[100:]]), None):
            got |= {row[:2]: row for row in told.itertuples(index=False, name=None)}
    assert sorted(got.values()) == bursts(rows, 50)
    assert store.calls == 4
