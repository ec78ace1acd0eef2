"""Top-N rankings and bounded row-frame analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.scan import (DEFAULT_ROWS_PER_BLOCK, block_of,
                                       keyed_previous)


def rank_within(df: DataFrame, group: list[str], order: list[Column], n: int,
                name: str = "rn") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them
    1..n in ``name`` (fewer when a group has fewer rows).

    The filter on ``row_number`` lets Spark insert a per-partition group
    limit before the shuffle, so at most ``n`` rows per group and map task
    are exchanged."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rn") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.  Each partition keeps its
    own top ``n`` before a single merge, so only ``n`` rows per partition
    move."""
    head = df.orderBy(*order).limit(n)
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return head.withColumn(name, F.row_number().over(w))


def moving_average(df: DataFrame, key: str, order: list[str], value: str,
                   preceding: int, block_col: str,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   name: str = "avg") -> DataFrame:
    """Average of ``value`` over each row and up to ``preceding`` earlier rows
    of its key in ``order``, truncated to an integer.

    ``block_col`` is an integral column that does not decrease along
    ``order``; the earlier rows come from a blockwise halo, so a hot key is
    still split over many tasks."""
    block = block_of(df, block_col, rows_per_block)
    prev = keyed_previous(df, [key], order, block, F.col(value), preceding, "__halo")
    vals = F.concat(F.transform("__halo", lambda x: x["v"]), F.array(F.col(value)))
    total = F.aggregate(vals, F.lit(0).cast("decimal(38,0)"),
                        lambda acc, v: acc + v.cast("decimal(38,0)"))
    return prev.withColumn(name, (total / F.size(vals)).cast("long")).drop("__halo")
