"""How likely visits are to lead to an order, learned from earlier ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.joins import orders_in_sessions
from clickweave.operators.windows import in_sessions, session_spans
from clickweave.session import checkpointed
from clickweave.sources.tables import read_table

SESSION = ["user_name", "session_start_ms"]
#: What a session is judged by, all from its clicks.
FEATURES = ["clicks", "carts", "products", "searches", "seconds", "has_cart", "ends_in_cart"]


def session_features(sessions: DataFrame) -> DataFrame:
    """One row of ``FEATURES`` per session of ``sessions``, clicks with their
    ``session_start_ms``.  Counts are logarithms, so long sessions don't outweigh
    all others."""
    cart = F.coalesce(F.col("url") == "/cart", F.lit(False))
    of = lambda start: F.log1p(F.count(F.when(F.col("url").startswith(start), 1)))
    return sessions.groupBy(*SESSION).agg(
        F.log1p(F.count("*")).alias("clicks"), F.log1p(F.count(F.when(cart, 1))).alias("carts"),
        of("/prod?").alias("products"), of("/search?").alias("searches"),
        F.log1p((F.max("ts_ms") - F.min("ts_ms")) / 1000).alias("seconds"),
        F.max(cart.cast("double")).alias("has_cart"), F.max_by(cart.cast("double"), F.struct("ts_ms", "seq")).alias("ends_in_cart"))


def purchase_prediction(spark: SparkSession, base: str, split_ms: int = 1_749_254_400_000, gap: int = 1_800_000) -> DataFrame:
    """Sessions that start at ``split_ms`` or later with their chance of an order:
    ``user_name, session_start_ms, bought, score``.

    A logistic regression learns from all earlier sessions.  Without any, ``score``
    is null."""
    c = read_table(spark, base, "click_log").select("seq", "user_name", "url", "ts_ms")
    spans = session_spans(c, "user_name", gap)
    s = in_sessions(c, spans, "user_name", gap)
    bought = orders_in_sessions(spans, read_table(spark, base, "app_payments"), gap) \
        .select(*SESSION, F.lit(True).alias("bought")).distinct()
    # Written, as the regression reads the earlier sessions many times.
    rows = checkpointed(session_features(s).join(bought, SESSION, "left").fillna(False, ["bought"]), "sessions")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    earlier, scored = rows.where(F.col("session_start_ms") < split_ms), rows.where(F.col("session_start_ms") >= split_ms)
    if earlier.isEmpty():
        return scored.select(*SESSION, "bought", F.lit(None).cast("double").alias("score"))
    model = LogisticRegression(family="binomial").fit(earlier.withColumn("label", F.col("bought").cast("double")))
    return model.transform(scored).select(*SESSION, "bought", vector_to_array("probability")[1].alias("score"))
