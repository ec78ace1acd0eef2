"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweave.session import ship_code

#: Documents that a Python worker holds at a time.  Texts may be long, so the
#: bound is far below Spark's default of 10,000 rows.
ROWS_PER_BATCH = 512


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document, from 0 to ``parts - 1``; a missing id counts as
    an empty one.  It depends on the id alone, so a document stays in its fold
    when the corpus grows."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def small_batches(spark: SparkSession) -> None:
    """Bound what one Arrow batch of whole texts may hold."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def other_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that an operator keeps beside those of its own,
    ``names``: one that is named like these, in any case, gives way to them."""
    own = {name.lower() for name in names}
    return [c for c in df.columns if c.lower() not in own]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, setup: Callable[[], Callable[[bytes], tuple]],
              added: pa.Schema) -> DataFrame:
    """``df`` with its column ``text``, and any named like one of ``added``,
    replaced by the columns ``added``.

    ``setup()`` runs once per task and returns the function that turns one
    text, as UTF-8 bytes, into the values of the added columns.  A null text
    is treated as an empty one."""
    ship_code()
    small_batches(df.sparkSession)
    kept = other_columns(df, ["text", *added.names])
    source = df.select(*kept, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = setup()
        for batch in batches:
            rows = [score(t) for t in batch.column("text").to_pylist()]
            columns = list(zip(*rows)) if rows else [()] * len(added)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(v, f.type) for v, f in zip(columns, added)],
                names=kept + added.names)

    schema = source.select(*kept).schema
    for field in from_arrow_schema(added):
        schema = schema.add(field)
    return source.mapInArrow(run, schema)


def hash_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer.  The choice
    depends on ``key`` alone, so it is the same in every run."""
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(buckets)) < int(buckets * rows / total))
