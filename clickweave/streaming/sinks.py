"""Stream forms of the jobs that end in a sink.

Each takes every distinct click once, late and untimed ones included, and a job
started again with the same checkpoint goes on where it stopped, with neither
loss nor repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.text import format_event
from clickweave.operators.aggregates import count_changes
from clickweave.plans.sinks import insert_jdbc, latest_urls, number_in_groups, read_jdbc
from clickweave.sinks import kv
from clickweave.sources.tables import stream_table
from clickweave.streaming.jobs import arrived_click_stream, counted_clicks
from clickweave.streaming.runner import DEFAULT_TIMEOUT_S, append_to_folder, await_done, held_rows

CLICK = ["seq", "user_name", "url", "ts_ms"]
GROUPED_CLICK = "seq long, user_name string, url string, ts_ms long, chunk long"
#: Rows of a text file: 1 GiB holds that many lines of a kilobyte.
TEXT_FILE_ROWS = 1 << 20


def buffered_groups_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                           group_rows: int = 10, end_of_input: bool = False,
                           files_per_trigger: int | None = None,
                           timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Clicks written in groups of ``group_rows``, in seq order within each
    micro-batch: ``seq, user_name, url, ts_ms, chunk``.

    Full groups go to ``folder/groups``.  The newest group waits in
    ``folder/newest`` for the next micro-batch, or the next run, to fill it.
    ``end_of_input`` also writes it while it is not full; if more input comes
    later, the filled group replaces it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        held = held_rows(batch.sparkSession, f"{folder}/newest", batch_id, GROUPED_CLICK)
        chunk, size = held.agg(F.max("chunk"), F.count("*")).first()
        full = size == group_rows  # such a group has been written; only its number counts
        before = 0 if chunk is None else (chunk + full) * group_rows
        clicks = batch.select(CLICK).persist()
        rows = clicks if full else held.select(CLICK).unionByName(clicks)
        end = before + clicks.count() + (0 if full else size)
        numbered = number_in_groups(rows, group_rows, start=before).select(*CLICK, "chunk")
        numbered.where(F.col("chunk") < end // group_rows).write.mode("overwrite").parquet(f"{folder}/groups/batch={batch_id}")
        newest = held if end == before else numbered.where(F.col("chunk") == (end - 1) // group_rows)
        newest.write.mode("overwrite").parquet(f"{folder}/newest/batch={batch_id}")
        clicks.unpersist()

    query = (arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName("buffered_groups").start())
    await_done(query, timeout_s)
    if end_of_input:
        after = spark.read.parquet(f"{folder}/newest").agg(F.max("batch")).first()[0]
        if after is not None:
            newest = held_rows(spark, f"{folder}/newest", after + 1, GROUPED_CLICK)
            if newest.count() < group_rows:
                # The next micro-batch writes to the same place.
                newest.write.mode("overwrite").parquet(f"{folder}/groups/batch={after + 1}")
    return spark.read.schema(GROUPED_CLICK).parquet(f"{folder}/groups").select(*CLICK, "chunk")


def text_files_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                      every: str | None = None, rows_per_file: int = TEXT_FILE_ROWS,
                      files_per_trigger: int | None = None,
                      timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Clicks as ``Event{...}`` text lines in a folder of text files:
    ``line``.

    With ``every`` (such as ``5 minutes``) the stream keeps running and starts
    new files at that pace; a file also ends after ``rows_per_file`` lines.
    Readers see finished files only."""
    lines = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger) \
        .select(format_event().alias("value"))
    append_to_folder(lines, folder, checkpoint, name="text_files", timeout_s=timeout_s, file_format="text",
                     max_rows_per_file=rows_per_file, every=every)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def latest_url_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                      hash_name: str = "click", files_per_trigger: int | None = None,
                      timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Each user's latest clicked url in the hash ``hash_name`` of ``store``, a
    Redis address or a folder: ``user_name, url``.

    A micro-batch sends one value per user.  Its version is the click's seq, so
    a replayed micro-batch or a re-delivered click changes nothing."""
    hashes = kv.open_store(spark, store)
    query = (stream_table(spark, source, "click_log", files_per_trigger).writeStream
             .foreachBatch(lambda batch, _: hashes.upsert(hash_name, latest_urls(batch)))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName("latest_url").start())
    await_done(query, timeout_s)
    return hashes.read(hash_name).select(F.col("field").alias("user_name"), F.col("value").alias("url"))


def jdbc_stream(spark: SparkSession, source: str, url: str, checkpoint: str, table: str = "clicks",
                user: str | None = None, password: str | None = None, driver: str | None = None,
                files_per_trigger: int | None = None, timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Every click's ``user_name, url`` appended to the database table ``table``
    at ``url``, once each.

    The tasks of a micro-batch insert their rows into ``<table>_arriving``.  One
    transaction then moves them to ``table`` and notes the micro-batch in
    ``<table>_batches``, so one that is replayed adds no row.  A table takes one
    stream."""
    login = (user, password, driver)
    arriving, batches = f"{table}_arriving", f"{table}_batches"
    rows = arrived_click_stream(spark, source, files_per_trigger=files_per_trigger).select("user_name", "url")
    # Creates the tables that are not there.
    insert_jdbc(spark.createDataFrame([], rows.schema), url, table, *login)
    insert_jdbc(spark.createDataFrame([], "batch long"), url, batches, *login)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch is read too, as the stream's own state needs that.
        insert_jdbc(batch, url, arriving, *login, mode="overwrite")
        noted = read_jdbc(spark, url, batches, *login).agg(F.max("batch")).first()[0]
        if noted is None or noted < batch_id:
            in_transaction(spark, url, [f"INSERT INTO {table} SELECT * FROM {arriving}", f"INSERT INTO {batches} VALUES ({batch_id})"],
                           *login)

    await_done(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).queryName("jdbc_clicks").start(), timeout_s)
    return read_jdbc(spark, url, table, *login)


def in_transaction(spark: SparkSession, url: str, statements: list[str], user: str | None, password: str | None,
                   driver: str | None) -> None:
    """Run SQL statements at a database, all or none."""
    java = spark.sparkContext._jvm.java
    if driver:
        java.lang.Class.forName(driver)
    login = java.util.Properties()
    for name, value in (("user", user), ("password", password)):
        if value is not None:
            login.setProperty(name, value)
    connection = java.sql.DriverManager.getConnection(url, login)
    try:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def count_changelog_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                           files_per_trigger: int | None = None,
                           timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """The changelog of the number of clicks per user: ``seq, op, user_name,
    cnt``, with ``+I`` for a user's first click and a ``-U``/``+U`` pair for
    every later one.  Counts are kept in keyed state."""
    changes = count_changes(counted_clicks(arrived_click_stream(spark, source, files_per_trigger=files_per_trigger)), "cnt")
    append_to_folder(changes, folder, checkpoint, name="count_changelog", timeout_s=timeout_s)
    return spark.read.parquet(folder).select("seq", "op", "user_name", "cnt")
