"""Alerts on what users leave undone, given once no click or payment that could
call them off is expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.time import floor_to
from clickweave.session import use_utc
from clickweave.sources.tables import stream_table
from clickweave.streaming.runner import DEFAULT_TIMEOUT_S, close_groups


def with_next_time(events: DataFrame, span: int, order: list[str]) -> DataFrame:
    """Bring ``next_ms`` up to date: when the same user's next event in ``order``
    is, null if that is far more than ``span`` ms away.

    Events are looked through in stretches of ``span`` ms, and the next one is in
    the same stretch or opens the one after it.  So a user with very many events
    is spread over many tasks."""
    e = events.withColumn("stretch", floor_to("ts_ms", span))
    after = e.groupBy("user_name", (F.col("stretch") - span).alias("stretch")).agg(F.min("ts_ms").alias("opens_ms"))
    inside = F.lead("ts_ms").over(Window.partitionBy("user_name", "stretch").orderBy(*order))
    return e.withColumn("inside_ms", inside).join(after, ["user_name", "stretch"], "left") \
        .withColumn("next_ms", F.least("next_ms", "inside_ms", "opens_ms")).select(*events.columns)


def abandoned_cart_alerts_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                                 wait: int = 1_800_000, *, delay_ms: int, end_of_input: bool = False,
                                 files_per_trigger: int | None = None,
                                 timeout_s: int | None = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Carts that their user neither pays for nor opens again within ``wait`` ms:
    ``user_name, cart_seq, cart_ts_ms, alert_ms``.

    A cart waits until no event up to ``alert_ms`` is expected, ``delay_ms`` behind
    the newest of both feeds, or until ``end_of_input``; then it is freed, with or
    without an alert.  Carts and payments whose own wait was over when they came go
    to ``folder/late``."""
    use_utc(spark)
    # Deliveries of a click are equal, so only those of carts need to be remembered.
    carts = stream_table(spark, source, "click_log", files_per_trigger).where("url = '/cart'").dropDuplicates(["seq"])
    feeds = [rows.where("user_name is not null and ts_ms is not null").select(
        "user_name", "seq", "ts_ms", F.lit(paid).alias("paid"), F.lit(None).cast("long").alias("next_ms"), F.col("ts_ms").alias("newest_ms"))
        for rows, paid in ((carts, False), (stream_table(spark, source, "app_payments", files_per_trigger), True))]
    alert = F.col("ts_ms") + wait

    def closed(time: int):
        return alert < time

    def give(events: DataFrame, before: int | None, _: int) -> dict[str, DataFrame]:
        late = F.lit(False) if before is None else closed(before)
        left = events.where(~late & ~F.col("paid") & (F.col("next_ms").isNull() | (F.col("next_ms") > alert)))
        return {"alerts": left.select("user_name", F.col("seq").alias("cart_seq"), F.col("ts_ms").alias("cart_ts_ms"), alert.alias("alert_ms")),
                "late": events.where(late).select("user_name", "seq", "ts_ms", "paid")}

    # A payment at the time of a cart is for that cart.
    close_groups(spark, feeds[0].unionByName(feeds[1]), folder, checkpoint,
                 "user_name string, seq long, ts_ms long, paid boolean, next_ms long, newest_ms long",
                 merge=lambda held, batch: with_next_time(held.unionByName(batch), wait, ["ts_ms", "paid", "seq"]),
                 closed=closed, give=give, delay_ms=delay_ms, end_of_input=end_of_input, name="abandoned_carts", timeout_s=timeout_s)
    return spark.read.parquet(f"{folder}/alerts").select("user_name", "cart_seq", "cart_ts_ms", "alert_ms")


ABANDONED_CART_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_name, ts_ms FROM click_log
           WHERE url = '/cart' AND user_name IS NOT NULL AND ts_ms IS NOT NULL)
SELECT user_name, seq AS cart_seq, ts_ms AS cart_ts_ms, ts_ms + 1800000 AS alert_ms FROM c
WHERE NOT EXISTS (SELECT 1 FROM app_payments p WHERE p.user_name = c.user_name AND p.ts_ms >= c.ts_ms AND p.ts_ms <= c.ts_ms + 1800000)
  AND NOT EXISTS (SELECT 1 FROM c d WHERE d.user_name = c.user_name AND d.ts_ms <= c.ts_ms + 1800000
                  AND (d.ts_ms > c.ts_ms OR (d.ts_ms = c.ts_ms AND d.seq > c.seq)))
"""
