"""Running a streaming plan over the input available now, and the sinks it
writes to.

A job's stream is started with ``trigger(availableNow=True)``: it takes
every file that has landed, in micro-batches, and stops.  Started again
with the same checkpoint folder it resumes where it stopped, so a
scheduled run every few minutes and a long-running query give the same
rows.

Two sinks cover the output modes:

* append mode writes each row once, through the Parquet file sink, whose
  commit log makes a replayed micro-batch a no-op;
* update mode writes each micro-batch's changed rows to its own
  ``batch=<id>`` folder, overwriting it when a failed batch is replayed.
  :func:`read_latest` keeps, per key, the row of the newest batch, which
  is the final value of every key once the input is consumed.

Spark's own windows drop rows behind the watermark.  :func:`close_groups` keeps
open groups as a table instead, drops nothing, and can close all of them when
the input ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Longest a run may take before it is stopped and reported; none by default,
#: as a large backlog takes as long as it takes.
DEFAULT_TIMEOUT_S: int | None = None


def await_done(query: StreamingQuery, timeout_s: int | None = DEFAULT_TIMEOUT_S) -> StreamingQuery:
    """Wait for an ``availableNow`` query to stop; raise its error, or a
    timeout error after stopping it."""
    finished = query.awaitTermination(timeout_s)  # None without a limit
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} still running after {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def append_to_folder(stream: DataFrame, folder: str, checkpoint: str,
                     name: str | None = None, partition_by: list[str] | None = None,
                     timeout_s: int | None = DEFAULT_TIMEOUT_S, file_format: str = "parquet",
                     max_rows_per_file: int = 0, every: str | None = None) -> StreamingQuery:
    """Run ``stream`` in append mode over the available input into files
    under ``folder``, exactly once per row.

    With ``every`` (such as ``5 minutes``) it does not stop at the end of the
    input but goes on, with a micro-batch, and so new files, at that pace."""
    writer = (stream.writeStream.format(file_format).outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_rows_per_file))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return await_done(writer.start(), timeout_s)


def upsert_batches(stream: DataFrame, folder: str, checkpoint: str,
                   name: str | None = None, timeout_s: int | None = DEFAULT_TIMEOUT_S,
                   mode: str = "update") -> StreamingQuery:
    """Run ``stream`` in update mode over the available input; micro-batch
    ``b``'s changed rows go to ``folder/batch=b``.  Overwriting that folder
    makes a replayed batch idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    writer = (stream.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return await_done(writer.start(), timeout_s)


def held_rows(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the micro-batch before ``batch_id`` left in ``folder`` for the
    next one; a replayed micro-batch finds the same rows."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={batch_id - 1}")


def read_latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The rows of an :func:`upsert_batches` folder with, per key, only the
    row of the newest batch: a map-side-combined aggregate on the keys."""
    rows = spark.read.parquet(folder)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def close_groups(spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str, schema: str, *,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], closed: Callable[[int], Column],
                 give: Callable[[DataFrame, int | None, int], dict[str, DataFrame]], delay_ms: int,
                 end_of_input: bool, name: str, timeout_s: int | None = DEFAULT_TIMEOUT_S) -> StreamingQuery:
    """Gather the rows of ``stream`` in groups and give each group's result once
    it has closed.

    ``schema`` is that of a group; its column ``newest_ms`` is the newest event
    time among its rows.  ``merge(open groups, new rows)`` gives the groups after a
    micro-batch.  ``closed(time)`` tells which of them are closed once no row
    before ``time`` is expected, which is ``delay_ms`` behind the newest one.
    ``give(groups, time, batch id)`` turns closed groups into output rows, by the
    name of the folder they go to; ``time`` is that before the micro-batch, so
    what had closed by then comes from a row that was later than ``delay_ms``.

    Groups lie in ``folder/groups/batch=<id>``, where a replayed micro-batch finds
    the same ones.  ``end_of_input`` closes all; if more input comes later, its
    first micro-batch replaces what that gave."""
    def groups(batch_id: int) -> tuple[DataFrame, int | None]:
        rows = spark.read.schema(schema).parquet(f"{folder}/groups/batch={batch_id}")
        newest = rows.agg(F.max("newest_ms")).first()[0]
        return rows, None if newest is None else newest - delay_ms

    def write(rows: DataFrame, before: int | None, batch_id: int) -> None:
        for part, given in give(rows, before, batch_id).items():
            given.write.mode("overwrite").parquet(f"{folder}/{part}/batch={batch_id}")

    def advance(batch: DataFrame, batch_id: int) -> None:
        held, before = groups(batch_id - 1)
        if before is not None:
            held = held.where(~closed(before))
        merged = merge(held, batch)
        merged.withColumn("newest_ms", F.greatest("newest_ms", F.lit(None if before is None else before + delay_ms).cast("long"))) \
            .write.mode("overwrite").parquet(f"{folder}/groups/batch={batch_id}")
        rows, after = groups(batch_id)
        write(rows.where(F.lit(False) if after is None else closed(after)), before, batch_id)

    # What the first micro-batch starts from.
    none = spark.createDataFrame([], schema)
    none.write.mode("overwrite").parquet(f"{folder}/groups/batch=-1")
    write(none, None, -1)
    query = await_done(stream.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint)
                       .trigger(availableNow=True).queryName(name).start(), timeout_s)
    if end_of_input:
        last = spark.read.parquet(f"{folder}/groups").agg(F.max("batch")).first()[0]
        rows, before = groups(last)
        write(rows if before is None else rows.where(~closed(before)), before, last + 1)
    return query
