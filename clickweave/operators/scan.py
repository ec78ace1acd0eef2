"""Order-dependent computations that stay parallel under skew.

Running totals, running maxima and "previous row" lookups are prefix scans
over an order column.  Written as ``Window.partitionBy(key).orderBy(seq)``
they put every row of a key into one task, so a key holding a third of
the data would land on one executor, and a global scan (no key) would put
all rows in one task.

Here the order column is cut into contiguous *blocks* of about
``rows_per_block`` rows.  Each ``(key, block)`` is scanned locally; the
per-block summaries (one row per key and block) are scanned across blocks
to give each block a *carry*, which enters the local scan as a row ahead of
all others, so the rows themselves are shuffled once.  Only the summary table
is ever ordered per key, and it has at most one row per block.  The same decomposition gives the last ``n``
values before each row ("halo") for lags and bounded row frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per block: large enough that blocks amortise the carry join,
#: small enough that one block of one key fits one task's memory.
DEFAULT_ROWS_PER_BLOCK = 4_000_000

_BLOCK = "__block"
#: Place of a row ahead of its block's scan: carried ones count from 0.
_AT = "__at"
_ROW = 2**31 - 1
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


#: Ranges of the order column that hold about equally many rows each.
QUANTILES = 128


def _range_of(column: str, starts: list[int], first: int = 0) -> str:
    """SQL for the number of the range that a value lies in, by bisection."""
    if len(starts) == 1:
        return str(first)
    half = len(starts) // 2
    return (f"if({column} < {starts[half]}L, {_range_of(column, starts[:half], first)}, "
            f"{_range_of(column, starts[half:], first + half)})")


def block_of(df: DataFrame, order_col: str,
             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Column | None:
    """Block id of each row: ranges of ``order_col`` with about
    ``rows_per_block`` rows each, never decreasing along it.

    One aggregate over the order column counts the rows and finds its
    quantiles, so stray values do not widen the blocks of the others.  Tables
    of more than ``QUANTILES`` blocks cut each range between two quantiles into
    parts of equal width.  ``None`` means one block: the scans then skip the
    carry step.  The column must be integral and non-null.
    """
    shares = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    n, cuts = df.agg(F.count(F.lit(1)), F.percentile_approx(order_col, shares, F.lit(100 * QUANTILES))).first()
    n_blocks = -(-n // max(1, rows_per_block))
    if n_blocks <= 1 or not cuts:
        return None
    step = max(1, QUANTILES // n_blocks)
    starts = sorted(set(cuts[:-1:step]))
    parts = max(1, -(-n_blocks // QUANTILES))
    number = _range_of(f"`{order_col}`", starts)
    if parts == 1:
        return F.expr(number).cast("long")
    ends = [*starts[1:], cuts[-1] + 1]
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.expr(number) + 1)
    width = [max(1, -(-(end - start) // parts)) for start, end in zip(starts, ends)]
    inside = F.call_function("div", F.col(order_col) - pick(starts), pick(width))
    return F.expr(number) * parts + F.least(F.greatest(inside, F.lit(0)), F.lit(parts - 1))


def _with_carry(rows: DataFrame, carry: DataFrame) -> DataFrame:
    """``rows`` and what earlier blocks hand on to theirs, which sorts first by
    ``_AT``."""
    return rows.withColumn(_AT, F.lit(_ROW)).unionByName(carry, allowMissingColumns=True)


def keyed_prefix(df: DataFrame, keys: list[str], order: list[str | Column],
                 block: Column | None, aggs: dict[str, tuple[Column, str]],
                 inclusive: bool = True) -> DataFrame:
    """Add one running aggregate per entry of ``aggs`` over rows of the same
    ``keys`` in ``order``.

    ``aggs`` maps an output name to ``(value, kind)`` with kind ``sum``,
    ``max`` or ``min`` (structs compare field by field, so ``max`` of a
    struct is an arg-max).  ``inclusive`` includes the current row;
    otherwise the aggregate covers strictly earlier rows.  ``block`` must
    not decrease along ``order`` within a key.
    """
    d = df.withColumn(_BLOCK, F.lit(0) if block is None else block)
    for name, (value, _) in aggs.items():
        d = d.withColumn(f"__v_{name}", value)
    part = [*keys, _BLOCK]
    combined = lambda over=None: [
        (c if over is None else c.over(over)).alias(f"__v_{name}")
        for name, (_, kind) in aggs.items() for c in [_AGG[kind](f"__v_{name}")]]
    if block is not None:
        carry_w = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        carry = d.groupBy(*part).agg(*combined()).select(*part, *combined(carry_w))
        d = _with_carry(d, carry.withColumn(_AT, F.lit(0)))
        order = [_AT, *order]
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = d.select("*", *[_AGG[kind](f"__v_{name}").over(local_w).alias(f"__l_{name}")
                          for name, (_, kind) in aggs.items()])
    if block is not None:
        out = out.where(F.col(_AT) == _ROW).drop(_AT)
    for name in aggs:
        out = out.withColumn(name, F.col(f"__l_{name}"))
    return out.drop(_BLOCK, *[f"__{p}_{n}" for n in aggs for p in "vl"])


def _last_n(arr: Column, n: int) -> Column:
    start = F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1))
    return F.slice(arr, start, F.lit(n))


def keyed_previous(df: DataFrame, keys: list[str], order: list[str | Column],
                   block: Column | None, value: Column, n: int, name: str) -> DataFrame:
    """Add ``name``: an array of the ``n`` (or fewer) values of the rows just
    before each row of the same ``keys`` in ``order``, oldest first.

    Values are wrapped as ``struct<v>`` so null values keep their place;
    read them with ``F.col(name)[i]["v"]`` or :func:`previous_value`.
    """
    d = df.withColumn(_BLOCK, F.lit(0) if block is None else block).withColumn("__pv", F.struct(value.alias("v")))
    part = [*keys, _BLOCK]
    if block is not None:
        place = [F.col(o) if isinstance(o, str) else o for o in order]
        if n == 1:
            tails = d.groupBy(*part).agg(F.array(F.max_by("__pv", F.struct(*place))).alias("__tail"))
        else:
            newest = Window.partitionBy(*part).orderBy(*[p.desc() for p in place])
            tails = d.withColumn("__rn", F.row_number().over(newest)).where(F.col("__rn") <= n).groupBy(*part) \
                .agg(F.reverse(F.transform(F.array_sort(F.collect_list(F.struct("__rn", "__pv"))), lambda x: x["__pv"])).alias("__tail"))
        carry_w = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(-n, -1)
        carry = tails.select(*part, _last_n(F.flatten(F.collect_list("__tail").over(carry_w)), n).alias("__tail"))
        d = _with_carry(d, carry.select(*part, F.posexplode("__tail").alias(_AT, "__pv")))
        order = [_AT, *order]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(-n, -1)
    out = d.withColumn(name, F.collect_list("__pv").over(w))
    if block is not None:
        out = out.where(F.col(_AT) == _ROW).drop(_AT)
    return out.drop(_BLOCK, "__pv")


def previous_value(arr: str | Column, back: int = 1) -> Column:
    """The value ``back`` rows before, from a :func:`keyed_previous` array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.try_element_at(a, F.lit(-back))["v"]
