"""User logic with keyed state and timers over a click stream.

The logic is a Spark ``StatefulProcessor``: it gets one user's new clicks of a
micro-batch, keeps what it needs in state of its own, and may set timers.
:func:`by_user` runs any such processor; the jobs below run those of this
module.  State lives in the checkpoint, so a job that is stopped and started
again goes on where it was.

Clicks of a micro-batch reach a processor unsorted.  Each processor here sorts
them as plain numbers, so ``files_per_trigger`` bounds what a user with very many
clicks puts in memory at once; no earlier click is read again.

Timers fire when the watermark passes them.  ``delay_ms`` is how far behind the
newest event time of earlier files a click may be.  ``end_of_input`` lets all
timers fire; a stream that ended this way takes no more clicks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickweave.functions.time import et_millis
from clickweave.session import RECOMMENDED_CONF, ship_code
from clickweave.streaming.jobs import arrived_click_stream
from clickweave.streaming.runner import DEFAULT_TIMEOUT_S, append_to_folder, read_latest, upsert_batches

#: Event time of the row that ends the input: the year 2200.
END_MS = 7_258_118_400_000


#: Groups that :func:`by_user_group` deals users to.  Checkpoints hold for this number.
USER_GROUPS = 1024


def by_user(clicks: DataFrame, processor: StatefulProcessor, schema: str, timers: bool = False,
            key: str = "user_name") -> DataFrame:
    """The rows of ``schema`` that ``processor`` gives for the clicks of each
    user.  With ``timers`` it may set event-time timers, and ``clicks`` must have
    a watermark."""
    ship_code()
    # The only state store that can hold several states of a key, and timers.
    clicks.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"])
    return clicks.groupBy(key).transformWithStateInPandas(
        processor, schema, "Append", "EventTime" if timers else "None")


def by_user_group(clicks: DataFrame, processor: StatefulProcessor, schema: str) -> DataFrame:
    """As :func:`by_user`, for a processor that takes a group of users at once,
    such as :class:`ManyUsers`."""
    group = F.pmod(F.xxhash64("user_name"), F.lit(USER_GROUPS))
    return by_user(clicks.withColumn("user_group", group), processor, schema, key="user_group")


def _in_order(rows: Iterator[pd.DataFrame], *columns: str) -> list[np.ndarray]:
    """``columns`` of a user's new clicks, sorted by the first, then the others."""
    parts = [[batch[c].to_numpy("int64") for c in columns] for batch in rows]
    whole = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort(whole[::-1])
    return [c[order] for c in whole]


def timed_by_user(spark: SparkSession, source: str, folder: str, delay_ms: int, end_of_input: bool,
                  files_per_trigger: int | None, time: str = "ts_ms") -> DataFrame:
    """Distinct clicks with a user and a time, ``time_ms`` and ``time_us``, under
    a watermark on it.  ``end_of_input`` lands a last row, of no user, far ahead
    of all clicks."""
    marks = f"{folder}/end"
    spark.createDataFrame([(END_MS,)] if end_of_input else [], "time_ms long").write.mode("append").parquet(marks)
    last = spark.readStream.schema("time_ms long").parquet(marks).select(
        F.lit(None).cast("string").alias("user_name"), F.lit(0).cast("long").alias("seq"), (F.col("time_ms") * 1000).alias("time_us"))
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger)
    micros = F.unix_micros(time) if dict(clicks.dtypes)[time] == "timestamp" else F.col(time) * 1000
    clicks = clicks.where(F.col("user_name").isNotNull() & F.col(time).isNotNull()) \
        .select("user_name", "seq", micros.alias("time_us"))
    return clicks.unionByName(last).withColumn("time_ms", F.expr("time_us div 1000")).withColumn("et", et_millis("time_ms")) \
        .withWatermark("et", f"{int(delay_ms)} milliseconds")


class ManyUsers(StatefulProcessor):
    """Runs ``logic`` for each user of a group, whose states it keeps as one.
    Each call to the state store takes longer than the few clicks of most users.

    ``logic`` gets a user's state, None at first, and the ``columns`` of the new
    clicks as arrays, sorted by the first, then the others.  It gives rows, and the
    last one is the user's new state.  ``state`` has the types of their fields."""

    def __init__(self, logic: Callable[..., list[tuple]], columns: list[str], state: dict[str, str]):
        self.logic, self.columns, self.state = logic, columns, state

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = {"user_name": "string", **self.state}
        self.states = handle.getValueState("states", ", ".join(f"{name} array<{kind}>" for name, kind in fields.items()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        numbers, parts = {}, []
        for batch in rows:
            codes, names = pd.factorize(batch["user_name"])
            known = np.array([numbers.setdefault(name, len(numbers)) for name in names])
            parts.append([known[codes], *(batch[c].to_numpy("int64") for c in self.columns)])
        whole = [np.concatenate(c) for c in zip(*parts)]
        order = np.lexsort(whole[::-1])
        user, *clicks = [c[order] for c in whole]
        ends = np.searchsorted(user, np.arange(len(numbers)), side="right").tolist()

        held = self.states.get()
        states = {} if held is None else {name: state for name, *state in zip(*held)}
        told = []
        for name, start, end in zip(numbers, [0, *ends], ends):
            given = self.logic(states.get(name), *(c[start:end] for c in clicks))
            states[name] = given[-1]
            told += [(name, *row) for row in given]
        self.states.update((list(states), *map(list, zip(*states.values()))))
        yield pd.DataFrame(told, columns=["user_name", *self.state])


class Bursts:
    """Groups a user's clicks into bursts.  A click opens a new burst if it comes
    ``gap`` ms or more after the one that opened the current burst."""

    STATE = dict.fromkeys(["burst", "start_ms", "first_seq", "last_seq", "clicks"], "long")
    SCHEMA = "user_name string, burst long, start_ms long, first_seq long, last_seq long, clicks long"

    def __init__(self, gap: int):
        self.gap = gap

    def __call__(self, current: list | None, seq: np.ndarray, ts: np.ndarray) -> list[tuple]:
        bursts = [list(current)] if current else []
        for s, t in zip(seq.tolist(), ts.tolist()):
            if not bursts or t >= bursts[-1][1] + self.gap:
                bursts.append([bursts[-1][0] + 1 if bursts else 1, t, s, s, 0])
            bursts[-1][3] = s
            bursts[-1][4] += 1
        return bursts


def click_bursts_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, gap: int = 10_000,
                        table: str = "skewed_clicks", files_per_trigger: int | None = None,
                        timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Each user's clicks in bursts: ``user_name, burst, start_ms, first_seq,
    last_seq, clicks``.  A micro-batch writes the bursts it opened or went on
    with, and the newest row of a burst holds.

    Clicks are taken in ``seq`` order.  Those of a file that lands after later
    clicks join the burst that is current then."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger, table=table) \
        .where("user_name is not null and ts_ms is not null").select("user_name", "seq", "ts_ms")
    upsert_batches(by_user_group(clicks, ManyUsers(Bursts(gap), ["seq", "ts_ms"], Bursts.STATE), Bursts.SCHEMA), folder, checkpoint, name="click_bursts",
                   timeout_s=timeout_s, mode="append")
    return read_latest(spark, folder, ["user_name", "burst"]).select("user_name", "burst", "start_ms", "first_seq", "last_seq", "clicks")


class Histories(StatefulProcessor):
    """Keeps a user's clicks in parts of ``size`` clicks.  Only the part that is
    still filling is in state, and new clicks are appended to it."""

    SCHEMA = "user_name string, part long, history array<struct<seq:long,url:string,ts_ms:long>>"

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.filling = handle.getListState("filling", "seq long, url string, ts_ms long")
        self.number = handle.getValueState("number", "part long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        clicks = [(s, u, t if timed else None) for s, u, t, timed in
                  zip(*(new[c].tolist() for c in ("seq", "url", "ts_ms", "timed")))]
        (number,) = self.number.get() if self.number.exists() else (1,)
        part, start = [tuple(c) for c in self.filling.get()] if self.filling.exists() else [], 0
        while start < len(clicks):
            added = clicks[start:start + self.size - len(part)]
            start += len(added)
            part += added
            yield pd.DataFrame({"user_name": [key[0]], "part": [number],
                                "history": [[dict(zip(("seq", "url", "ts_ms"), c)) for c in part]]})
            if len(part) < self.size:
                self.filling.appendList(added)
            else:
                self.filling.clear()
                part, number = [], number + 1
        self.number.update((number,))


def click_histories_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, size: int = 1000,
                           files_per_trigger: int | None = None,
                           timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Each user's clicks so far in arrival order, in parts of ``size`` clicks:
    ``user_name, part, history``.  So no row grows with the user.

    A micro-batch writes the parts it added to, and the newest row of a part
    holds.  Clicks of a file that lands after later clicks come after these."""
    clicks = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).where(F.col("user_name").isNotNull()) \
        .select("user_name", "seq", "url", F.coalesce("ts_ms", F.lit(0)).alias("ts_ms"), F.col("ts_ms").isNotNull().alias("timed"))
    upsert_batches(by_user(clicks, Histories(size), Histories.SCHEMA), folder, checkpoint, name="click_histories",
                   timeout_s=timeout_s, mode="append")
    return read_latest(spark, folder, ["user_name", "part"])


class PeriodicTotal(StatefulProcessor):
    """A user's number of clicks so far, told ``period`` ms after the first
    click that follows the time it was last told.  Clicks wait in state until a
    timer tells them, and that timer sets the next."""

    SCHEMA = "user_name string, fire_ms long, total long"

    def __init__(self, period: int):
        self.period = period

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "total long, fire_ms long")
        self.waiting = handle.getListState("waiting", "time_ms long, clicks long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        times, clicks = np.unique(np.concatenate([batch["time_ms"].to_numpy("int64") for batch in rows]), return_counts=True)
        self.waiting.appendList(list(zip(times.tolist(), clicks.tolist())))
        total, fire = self.total.get() if self.total.exists() else (0, None)
        first = int(times[0]) + self.period
        if fire is None or first < fire:  # an earlier click than those waiting
            if fire is not None:
                self.handle.deleteTimer(fire)
            self.handle.registerTimer(first)
            self.total.update((total, first))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        total, fire = self.total.get()
        waiting, told = sorted(self.waiting.get()), []
        at = 0
        while fire is not None and fire <= timerValues.getCurrentWatermarkInMs():
            while at < len(waiting) and waiting[at][0] <= fire:
                total += waiting[at][1]
                at += 1
            told.append((key[0], fire, total))
            fire = waiting[at][0] + self.period if at < len(waiting) else None
        if fire is None:
            self.waiting.clear()
        else:
            self.waiting.put(waiting[at:])
            self.handle.registerTimer(fire)
        self.total.update((total, fire))
        yield pd.DataFrame(told, columns=["user_name", "fire_ms", "total"])


def periodic_total_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, period: int = 10_000,
                          *, delay_ms: int, end_of_input: bool = False, files_per_trigger: int | None = None,
                          timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Each user's click total as it is told: ``user_name, fire_ms, total``."""
    clicks = timed_by_user(spark, source, folder, delay_ms, end_of_input, files_per_trigger)
    append_to_folder(by_user(clicks, PeriodicTotal(period), PeriodicTotal.SCHEMA, timers=True), f"{folder}/totals", checkpoint,
                     name="periodic_total", timeout_s=timeout_s)
    return spark.read.schema(PeriodicTotal.SCHEMA).parquet(f"{folder}/totals")


class Reminders(StatefulProcessor):
    """Tells every click as it arrives, and ``delay`` ms after its time a
    reminder.  Reminders of one user for the same moment are one."""

    SCHEMA = "kind string, user_name string, ts_ms long, seq long"

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            if key[0] is None:
                continue
            for time in batch["time_ms"].unique().tolist():
                self.handle.registerTimer(time + self.delay)
            yield pd.DataFrame({"kind": "arrival", "user_name": key[0], "ts_ms": batch["time_ms"], "seq": batch["seq"]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["timer"], "user_name": [key[0]], "ts_ms": [expiredTimerInfo.getExpiryTimeInMs()],
                            "seq": pd.array([None], "Int64")})


def reminders_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, delay: int = 10_000,
                     *, delay_ms: int, end_of_input: bool = False, files_per_trigger: int | None = None,
                     timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Clicks as they arrive and the timers they set: ``kind, user_name, ts_ms,
    seq``."""
    clicks = timed_by_user(spark, source, folder, delay_ms, end_of_input, files_per_trigger)
    append_to_folder(by_user(clicks, Reminders(delay), Reminders.SCHEMA, timers=True), f"{folder}/events", checkpoint,
                     name="reminders", timeout_s=timeout_s)
    return spark.read.schema(Reminders.SCHEMA).parquet(f"{folder}/events")


class FreshPrevious(StatefulProcessor):
    """Gives every click the one before it, unless that is ``ttl`` ms old or
    more.  A timer forgets a user's last click at that age."""

    SCHEMA = "seq long, user_name string, prev_seq long"

    def __init__(self, ttl: int):
        self.ttl = ttl

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "seq long, time_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        seq, time = _in_order(rows, "seq", "time_us")
        known = self.last.exists()
        last_seq, last_time = self.last.get() if known else (-1, int(time[0]) - 1000 * self.ttl)
        if known:
            self.handle.deleteTimer(last_time // 1000 + self.ttl)
        self.last.update((int(seq[-1]), int(time[-1])))
        self.handle.registerTimer(int(time[-1]) // 1000 + self.ttl)
        fresh = np.diff(time, prepend=last_time) < 1000 * self.ttl
        yield pd.DataFrame({"seq": seq, "user_name": key[0],
                            "prev_seq": pd.Series(np.append(last_seq, seq[:-1])).astype("Int64").where(fresh)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last.clear()
        yield from ()


def fresh_previous_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, ttl: int = 3_600_000,
                          *, delay_ms: int, files_per_trigger: int | None = None,
                          timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Every click with its user's previous one while that is fresh: ``seq,
    user_name, prev_seq``.  Time is when clicks arrived, so files must land in
    that order, but for ``delay_ms``, which is 1 at least."""
    clicks = timed_by_user(spark, source, folder, delay_ms, False, files_per_trigger, time="ingest_ts")
    append_to_folder(by_user(clicks, FreshPrevious(ttl), FreshPrevious.SCHEMA, timers=True), f"{folder}/clicks", checkpoint,
                     name="fresh_previous", timeout_s=timeout_s)
    return spark.read.schema(FreshPrevious.SCHEMA).parquet(f"{folder}/clicks")
