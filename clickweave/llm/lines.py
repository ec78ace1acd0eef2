"""Column expressions on the words and lines of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as it separates words.
SPACE = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def has_word(line: Column) -> Column:
    return line.rlike("[^ \\t-\\r]")


def line_hash(line: Column) -> Column:
    """Equal for lines that differ in case or white space alone."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE, " "))))
