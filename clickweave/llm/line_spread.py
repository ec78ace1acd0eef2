"""Removal of lines that many sites share.

How many sites a line stands on is sketched with one HyperLogLog per line,
merged by aggregation.  Where the estimate is too close to the limit to decide,
the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.lines import has_word, line_hash, lines
from clickweave.session import checkpointed

#: Sites on which a line must stand to count as boilerplate.
MIN_SITES = 10
#: Registers of a sketch, as a power of two.
SKETCH_BITS = 10
#: Estimates within so many standard errors of the limit are counted exactly.
NEAR_ERRORS = 5


def shared_lines(found: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``line, first_id`` for every line of ``found`` (``line``, ``site``,
    ``doc_id``) that stands on ``min_sites`` sites or more."""
    error = NEAR_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    sketched = found.groupBy("line").agg(
        F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sketch"), F.min("doc_id").alias("first_id")) \
        .withColumn("sites", F.hll_sketch_estimate("sketch")) \
        .where(F.col("sites") >= min_sites * (1 - error)).drop("sketch")
    likely = checkpointed(sketched, "spread")
    near = likely.where(F.col("sites") <= min_sites * (1 + error)).select("line")
    exact = found.join(near, "line", "left_semi").groupBy("line") \
        .agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites)
    sure = likely.where(F.col("sites") > min_sites * (1 + error))
    return sure.select("line", "first_id").union(likely.join(exact, "line").select("line", "first_id"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source`` as the site) as
    ``row``, a struct of its columns, with ``clean_text``, ``n_lines`` and
    ``n_removed``.

    A line with a word is removed if it stands on ``min_sites`` sites or more;
    case and white space do not tell lines apart.  It stays in the document
    with the smallest ``doc_id`` that holds it, so that text copied between
    sites is kept once.  All other lines, blank ones included, stay as they
    are and in order.

    A null text stays null and has no lines.  A missing source counts as no
    site, and a missing ``doc_id`` is never the first.  Repeated rows are
    treated alike; an empty table gives an empty table.
    """
    keys = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")]
    # A line without a word gets no hash; it keeps its place in the text.
    hashes = F.transform(lines(F.col("text")), lambda x: F.when(has_word(x), line_hash(x)))
    found = checkpointed(
        docs.select("doc_id", *keys, F.col("source").alias("site"), F.posexplode(hashes).alias("place", "line"))
        .where("line is not null"), "lines")
    shared = checkpointed(shared_lines(found, min_sites, sketch_bits), "shared")
    gone = found.join(shared, "line").where(~F.col("id").eqNullSafe(F.col("first_id"))) \
        .groupBy(F.col("id").alias("gone_id"), F.col("hash").alias("gone_hash")).agg(F.collect_set("place").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), *keys, F.col("text").alias("whole"))
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("hash") == F.col("gone_hash")), "left")
    own = lines(F.col("whole"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("own") - 1), "gone")
    return joined.withColumn("own", own).select(
        "row",
        F.when(F.col("gone").isNull(), F.col("whole"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("own", i)), "\n")).alias("clean_text"),
        F.when(F.col("whole").isNull(), 0).otherwise(F.size("own")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"))


def line_dedup(spark, tables: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    cleaned = remove_shared_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed",
                          F.col("clean_text").alias("text"))
