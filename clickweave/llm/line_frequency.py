"""Quality rules of single texts, and line frequency across documents.

A line that many documents of one host repeat is furniture: navigation, legal
notes, page templates.  Such lines are removed from every document, and a
document of which little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.lines import has_word, line_hash, lines, words
from clickweave.session import checkpointed

#: A line is furniture above this share of its host's documents, ...
MAX_SHARE = 0.01
#: ... but never below this number of documents.
MIN_DOCUMENTS = 20
#: A document is depleted when less than this share of its characters is left.
MIN_LEFT = 0.3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def window_keys(word_list: Column, low_bits: Column) -> Column:
    """One number for each window of three words, in the order of their
    hashes: the hash, with its low bits replaced by the window's place."""
    hashed = lambda i: F.xxhash64(F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2))
    return F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(word_list) - 3),
        lambda i: hashed(i).bitwiseAND(F.bitwise_not(low_bits)).bitwiseOR(i.cast("bigint"))))


def words_in_repeats(keys: Column, low_bits: Column) -> Column:
    """How many words lie in windows whose hash a neighbour shares."""
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(low_bits)) == 0, F.lit(False))
    repeated = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    places = F.transform(repeated, lambda x: x.bitwiseAND(low_bits))
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules of single texts need, in place
    of ``text``."""
    kept = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    placed = F.transform(lines(F.col("text")), lambda x, i: F.struct(x.alias("line"), i.alias("place")))
    own = F.filter(placed, lambda x: has_word(x["line"]))
    split = docs.select(*kept, words(F.col("text")).alias("words"), own.alias("lines"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"))
    # The place of a window takes as many low bits as the text needs.
    low = F.expr("shiftleft(1L, length(bin(size(words)))) - 1L")
    keyed = split.withColumn("low", low).withColumn(
        "keys", F.when(F.size("words") >= 3, window_keys(F.col("words"), F.col("low"))))
    return keyed.select(
        *kept, F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines.line"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("keys").isNull(), 0).otherwise(words_in_repeats(F.col("keys"), F.col("low")))
        .cast("bigint").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_hash(x["line"]).alias("line"), F.length(x["line"]).alias("chars"),
                                                x["place"].alias("place"))).alias("lines"))


def apply_quality_rules(docs: DataFrame, max_share: float = MAX_SHARE, min_documents: int = MIN_DOCUMENTS,
                        min_left: float = MIN_LEFT, min_words: int = MIN_WORDS,
                        max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Counts, verdict and ``clean_text``, the text without furniture lines,
    for every row of ``docs`` (``doc_id``, ``text``, ``source`` as the host;
    other columns are ignored).

    A text fails by itself with fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words lie in repeated three-word windows.

    Across documents, a line is furniture if more than ``max_share`` of its
    host's documents hold it, and more than ``min_documents``.  Lines are equal
    if they differ in case or white space alone; documents with equal texts
    count once, so a page that was crawled often does not condemn itself.  A
    document that keeps less than ``min_left`` of its characters without
    furniture is rejected.  All other lines, blank ones included, stay as they
    are and in order.

    A null or empty text has no words and fails; null stays null.  Rows
    without a source form a host of their own.  Repeated rows each get their
    result; an empty table gives an empty table.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    measured = checkpointed(text_measures(docs.select(key.alias("key"), "text")), "measures")
    found = measured.select("key", "key.source", "key.text_hash", F.inline("lines"))
    # Both sides of the share count distinct texts.
    hosts = measured.select("key.source", "key.text_hash").distinct().groupBy(F.col("source").alias("host")) \
        .agg(F.greatest(F.lit(float(min_documents)), F.count("*") * max_share).alias("most"))
    counted = found.groupBy("source", "line").agg(F.count_distinct("text_hash").alias("documents")) \
        .where(F.col("documents") > min_documents)
    furniture = checkpointed(
        counted.join(hosts, counted["source"].eqNullSafe(hosts["host"])).where("documents > most")
        .select("host", F.col("line").alias("furniture")), "furniture")
    removed = found.join(furniture, found["source"].eqNullSafe(furniture["host"]) & (F.col("line") == F.col("furniture"))) \
        .groupBy("key").agg(F.collect_set(F.struct("place", "chars")).alias("gone"))
    chars = lambda found: F.aggregate(found, F.lit(0).cast("bigint"), lambda total, x: total + x["chars"])
    # Repeated rows have one verdict.
    judged = measured.withColumn("line_chars", chars("lines")).drop("lines").dropDuplicates(["key"]).join(removed, "key", "left") \
        .withColumn("left_share", F.coalesce(1 - chars("gone") / F.col("line_chars"), F.lit(1.0))) \
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    own = lines(F.col("text"))
    left = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("gone.place"))
    clean = F.when(F.col("gone").isNull(), F.col("text")) \
        .otherwise(F.array_join(F.transform(left, lambda i: F.get(own, i)), "\n"))
    return docs.select("doc_id", "text", key.alias("key")).join(judged, "key").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("left_share") >= min_left)).alias("kept"), "left_share", clean.alias("clean_text"))


def quality_rules(spark, tables: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return apply_quality_rules(spark.read.parquet(f"{tables}/documents.parquet")).drop("clean_text")
