"""Event-time column expressions on epoch milliseconds.

Window arithmetic is done on ``bigint`` milliseconds with ``pmod``, which
floors toward minus infinity, so windows align to epoch 0 for negative
times too.  Everything here is a native Catalyst expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_400_YEARS = 146_097 * 86_400_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: str | Column, step: int) -> Column:
    """Greatest multiple of ``step`` not above ``c``."""
    c = col_of(c)
    return c - F.pmod(c, F.lit(step))


def floor_div(c: str | Column, step: int) -> Column:
    """``floor(c / step)`` in exact integer arithmetic."""
    return (floor_to(c, step) / F.lit(step)).cast("long")


def et_millis(ts_ms: str | Column = "ts_ms") -> Column:
    """Event time keeping milliseconds (UTC)."""
    return F.timestamp_millis(col_of(ts_ms))


def et_seconds(ts_ms: str | Column = "ts_ms") -> Column:
    """Event time cut to whole seconds (UTC)."""
    return F.timestamp_seconds(floor_div(ts_ms, 1000))


def epoch_millis(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds, floored."""
    return F.unix_millis(col_of(ts))


def sliding_starts(ts_ms: str | Column, size: int, slide: int) -> Column:
    """Array of the starts of every ``[s, s + size)`` window, ``s`` a multiple
    of ``slide``, that contains ``ts_ms``."""
    t = col_of(ts_ms)
    last = floor_to(t, slide)
    low = t - F.lit(size - 1)
    first = low + F.pmod(-low, F.lit(slide))
    return F.sequence(first, last, F.lit(slide))


def cumulate_ends(ts_ms: str | Column, step: int, size: int) -> Column:
    """Array of the ends of the cumulating windows ``[s, s + k*step)`` of the
    ``size`` window ``[s, s + size)`` that contain ``ts_ms``."""
    t = col_of(ts_ms)
    start = floor_to(t, size)
    first_end = floor_to(t, step) + F.lit(step)
    return F.sequence(first_end, start + F.lit(size), F.lit(step))


def format_event_time(ts_ms: str | Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.f``: the fraction keeps its significant
    digits, at least one (1500 ms -> ``...01.5``, 1000 ms -> ``...01.0``)."""
    t = col_of(ts_ms)
    # The calendar repeats every 400 years, so times outside the years 1 to
    # 9999 are formatted from a time inside them.
    common = t.between(-62_135_596_800_000, 253_402_300_799_999)
    near = F.when(common, t).otherwise(F.pmod(t, F.lit(MILLIS_PER_400_YEARS)))
    cycles = F.floor(t.cast("decimal(38,0)") / MILLIS_PER_400_YEARS)
    year = F.when(common, F.date_format(et_millis(near), "yyyy")) \
        .otherwise((F.year(et_millis(near)) + cycles * 400).cast("long").cast("string"))
    base = F.concat(year, F.date_format(et_millis(near), "-MM-dd HH:mm:ss"))
    millis = F.format_string("%03d", F.pmod(t, F.lit(1000)))
    frac = F.regexp_replace(millis, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(base, F.lit("."), frac)
