"""Aggregations without windows: word counts, running per-key values,
the running leader, keyed "state" snapshots and the SQL group count.

Running values are prefix scans over arrival order (``seq``) and use the
blockwise scan of :mod:`clickweave.operators.scan`, so one hot key or the
global order never lands in a single task.  Final per-key snapshots are
plain aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import java_split
from clickweave.operators.scan import (DEFAULT_ROWS_PER_BLOCK, block_of,
                                       keyed_prefix)


# --- words -----------------------------------------------------------------

def word_occurrences(lines: DataFrame, line_col: str = "line",
                     id_col: str = "line_id") -> DataFrame:
    """One row per token: ``id_col, pos`` (1-based), ``word``.

    Lines split at single spaces only, Java style (see
    :func:`clickweave.functions.text.java_split`)."""
    return lines.select(
        id_col, F.posexplode(java_split(line_col, " ")).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, cnt`` over all lines; repeated lines count every time."""
    words = lines.select(F.explode(java_split(line_col, " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, line_col: str = "line",
                       id_col: str = "line_id",
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every occurrence with the count of its word so far, in (line, pos)
    order: ``line_id, pos, word, cnt``."""
    occ = word_occurrences(lines, line_col, id_col)
    block = block_of(lines, id_col, rows_per_block)
    out = keyed_prefix(occ, ["word"], [id_col, "pos"], block,
                       {"cnt": (F.lit(1).cast("long"), "sum")})
    return out.select(id_col, "pos", "word", "cnt")


# --- running values per key, in arrival order --------------------------------

def running_count(df: DataFrame, key: str = "user_name", order: str = "seq",
                  name: str = "cnt",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: the number of rows of the same key up to this one."""
    block = block_of(df, order, rows_per_block)
    return keyed_prefix(df, [key], [order], block,
                        {name: (F.lit(1).cast("long"), "sum")})


def running_max(df: DataFrame, key: str = "user_name", order: str = "seq",
                value: str = "ts_ms", carry: str = "url",
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``max_<value>``: the greatest non-null value so far, and replace
    ``carry`` by the key's first row's value."""
    block = block_of(df, order, rows_per_block)
    out = keyed_prefix(df, [key], [order], block, {
        "__max": (F.col(value), "max"),
        "__first": (F.struct(F.col(order).alias("o"), F.col(carry).alias("c")), "min"),
    })
    return out.withColumn(carry, F.col("__first.c")) \
        .withColumn("max_" + value, F.col("__max")).drop("__max", "__first")


def running_max_by(df: DataFrame, key: str = "user_name", order: str = "seq",
                   value: str = "ts_ms", fields: tuple[str, ...] = ("url",),
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``best``: the whole row with the greatest non-null ``value`` so
    far; on a tie the earlier row (smaller ``order``) wins."""
    block = block_of(df, order, rows_per_block)
    cand = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("v"), (-F.col(order)).alias("neg_order"),
        F.col(order).alias("best_" + order),
        *[F.col(f).alias(f) for f in fields], F.col(value).alias(value)))
    return keyed_prefix(df, [key], [order], block, {"best": (cand, "max")})


def most_active(df: DataFrame, key: str = "user_name", order: str = "seq",
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """After each row, the key with the highest running count; the newer
    row wins a tie.  Adds ``leader`` and ``leader_cnt``.

    The leader after row i is the arg-max of ``(count_j, order_j)`` over
    rows j <= i, so two prefix scans (per key, then global) compute it."""
    block = block_of(df, order, rows_per_block)
    counted = keyed_prefix(df, [key], [order], block,
                           {"__c": (F.lit(1).cast("long"), "sum")})
    lead = F.struct(F.col("__c").alias("c"), F.col(order).alias("o"),
                    F.col(key).alias("k"))
    out = keyed_prefix(counted, [], [order], block, {"__lead": (lead, "max")})
    return out.withColumn("leader", F.col("__lead.k")) \
        .withColumn("leader_cnt", F.col("__lead.c")).drop("__c", "__lead")


def count_changelog(df: DataFrame, key: str = "user_name", order: str = "seq",
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The changelog of a running count per key: ``order, op, key, cnt``; a
    null key is its own group."""
    return count_changes(running_count(df, key, order, "__c", rows_per_block), "__c", key, order)


def count_changes(counted: DataFrame, count: str, key: str = "user_name", order: str = "seq") -> DataFrame:
    """What each row of a running ``count`` changes: ``+I`` for a key's first
    row, then ``-U`` (old count) and ``+U`` (new count) for every later one."""
    n = F.col(count)
    change = F.when(n == 1, F.array(F.struct(F.lit("+I").alias("op"), n.alias("cnt")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (n - 1).alias("cnt")),
                           F.struct(F.lit("+U").alias("op"), n.alias("cnt"))))
    return counted.select(order, F.inline(change), key) \
        .select(order, "op", key, "cnt")


def count_groups(df: DataFrame, n: int, key: str = "user_name",
                 order: str = "seq", value: str = "ts_ms",
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Count windows: each key's rows, numbered in ``order``, cut into
    consecutive groups of ``n``; each full group gives ``grp`` (1-based),
    ``avg_<value>`` = floor(sum / n) and ``last_<order>``."""
    numbered = running_count(df, key, order, "__rn", rows_per_block)
    grp = F.expr(f"(__rn - 1) div {int(n)} + 1")
    total = F.sum(F.col(value).cast("decimal(38,0)"))
    return (numbered.withColumn("grp", grp)
            .groupBy(key, "grp")
            .agg(F.count(F.lit(1)).alias("__k"), total.alias("__s"),
                 F.max(order).alias("last_" + order))
            .where(F.col("__k") == n)
            .select(key, "grp",
                    F.floor(F.col("__s") / F.lit(n)).cast("long").alias("avg_" + value),
                    "last_" + order))


# --- keyed snapshots (final state per key) ----------------------------------

def latest_per_key(df: DataFrame, key: str, order: str,
                   fields: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (value-state snapshot)."""
    best = F.max_by(F.struct(F.col(order), *[F.col(f) for f in fields]), F.col(order))
    return df.groupBy(key).agg(best.alias("__b")).select(
        key, *[F.col("__b")[c].alias(c) for c in [order, *fields]])


def history_per_key(df: DataFrame, key: str, order: str, fields: list[str],
                    name: str = "history", block: Column | None = None) -> DataFrame:
    """All rows of each key as one array sorted by ``order`` (list state).

    Lists are sorted per ``(key, block)`` first and then concatenated in
    block order, so no task sorts a hot key's whole history.  The result
    row of a key still holds its whole history, as large as that key's
    data: use it for bounded histories or with a time filter."""
    item = F.struct(F.col(order).alias(order), *[F.col(f).alias(f) for f in fields])
    if block is None:
        return df.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias(name))
    parts = df.withColumn("__blk", block).groupBy(key, "__blk").agg(
        F.sort_array(F.collect_list(item)).alias("__part"))
    return parts.groupBy(key).agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("__blk", "__part"))),
        lambda x: x["__part"])).alias(name))


def count_map_per_key(df: DataFrame, key: str, sub_key: str,
                      name: str = "counts") -> DataFrame:
    """Per key, a map from each non-null sub-key value to its row count."""
    per = df.where(F.col(sub_key).isNotNull()) \
        .groupBy(key, F.col(sub_key).alias("__sk")).agg(F.count(F.lit(1)).alias("__n"))
    return per.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("__sk", "__n"))).alias(name))
