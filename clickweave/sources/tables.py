"""Readers for the raw feeds, batch and streaming, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw feed as a batch DataFrame, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """One raw feed as a streaming DataFrame over the files of its folder.

    ``base/name.parquet`` is a folder that new files land in; each micro-batch takes at most ``files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(base, name))


def _distinct(spark: SparkSession, base: str, name: str,
              cols: list[str] | None) -> DataFrame:
    """``name`` with one row per record, reading only ``cols`` (plus the
    identity column) so the scan and the de-duplicating shuffle stay narrow.

    Re-deliveries are equal in all columns.  Comparing whole rows lets Spark
    aggregate by hash, without a sort, and push filters into the scan."""
    identity = schemas.IDENTITY[name]
    df = read_table(spark, base, name)
    if cols:
        keep = [identity] + [c for c in cols if c != identity]
        df = df.select(*keep)
    return df.distinct()


def clicks(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    """The click feed with one row per distinct ``seq``."""
    return _distinct(spark, base, "click_log", cols)


def app_orders(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    """App payment events with one row per distinct ``order_id``."""
    return _distinct(spark, base, "app_payments", cols)


def provider_notices(spark: SparkSession, base: str,
                     cols: list[str] | None = None) -> DataFrame:
    """Provider notices with one row per distinct ``seq``."""
    return _distinct(spark, base, "provider_payments", cols)


def actions(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    """User actions with one row per distinct ``seq``."""
    return _distinct(spark, base, "action_log", cols)
