"""Explicit schemas of the raw feeds; jobs never infer a schema from data."""

from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

CLICK_LOG = StructType([
    StructField("seq", LongType()),
    StructField("user_name", StringType()),
    StructField("url", StringType()),
    StructField("ts_ms", LongType()),
    StructField("ingest_ts", TimestampType()),
])

CLICK_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("line", StringType()),
])

APP_PAYMENTS = StructType([
    StructField("order_id", StringType()),
    StructField("user_name", StringType()),
    StructField("channel", StringType()),
    StructField("ts_ms", LongType()),
    StructField("seq", LongType()),
])

PROVIDER_PAYMENTS = StructType([
    StructField("order_id", StringType()),
    StructField("channel", StringType()),
    StructField("status", StringType()),
    StructField("ts_ms", LongType()),
    StructField("seq", LongType()),
])

ACTION_LOG = StructType([
    StructField("seq", LongType()),
    StructField("user_name", StringType()),
    StructField("action", StringType()),
])

ACTION_RULES = StructType([
    StructField("rule_seq", LongType()),
    StructField("action1", StringType()),
    StructField("action2", StringType()),
])

WORD_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("line", StringType()),
])

#: Table name -> schema, for the readers.
TABLES = {
    "click_log": CLICK_LOG,
    "skewed_clicks": CLICK_LOG,
    "click_lines": CLICK_LINES,
    "app_payments": APP_PAYMENTS,
    "provider_payments": PROVIDER_PAYMENTS,
    "action_log": ACTION_LOG,
    "action_rules": ACTION_RULES,
    "word_lines": WORD_LINES,
}

#: The column whose equal values mark re-deliveries of one record.
IDENTITY = {
    "click_log": "seq",
    "skewed_clicks": "seq",
    "app_payments": "order_id",
    "provider_payments": "seq",
    "action_log": "seq",
}
