"""Finds benchmark items inside documents.

An item is short and a document may be long, so their similarity is low even
where the document holds the whole item; what counts is containment, the share
of the item's shingles that the document holds.  Items are partitioned by size,
and each is sketched by the smallest hashes of its shingles: all of them for a
short item, a fixed number for a long one.  The share of a sketch that a
document holds estimates the containment.  Items that pass are compared with
the document shingle by shingle.

An item with fewer words than a shingle is searched as a whole.  Scripts that
put no spaces between words count each character as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.sizing import broadcast_if_small
from clickweave.session import checkpointed

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Hashes in the sketch of an item that has more shingles than that.
SKETCH_SIZE = 16
#: A document becomes a candidate with this share of a sketch.  At 0.8
#: containment, a sketch of 16 stays below it once in about ten million times.
CANDIDATE_SHARE = 0.25


#: A character of a script without spaces, with its marks.
UNSPACED = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}\\p{IsTibetan}]"


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, marks and digits."""
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED}\\p{{M}}*)", " $1 ")).otherwise(text)
    return F.array_remove(F.split(spaced, "[^\\p{L}\\p{M}\\p{N}]+"), "")


def shingles(words: Column, size: int, join) -> Column:
    """Distinct runs of ``size`` words, each put through ``join``; none if
    there are fewer words."""
    made = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                       lambda i: join(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, F.array_distinct(made))


def item_shingles(words: Column, join) -> Column:
    """The shingles of an item; a shorter one has its whole word sequence."""
    return F.coalesce(*[shingles(words, size, join) for size in range(SHINGLE_WORDS, 0, -1)])


def text_shingles(words: Column, sizes: list[int], join) -> Column:
    """The runs of a document of every size in ``sizes``."""
    if len(sizes) == 1:
        return shingles(words, sizes[0], join)
    return F.flatten(F.filter(F.array(*[shingles(words, size, join) for size in sizes]), lambda x: x.isNotNull()))


def joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def item_sketches(items: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``item, shingle, least``: the sketch of every item, and how many of its
    hashes a candidate must hold.  The size of the item sets both."""
    hashes = F.sort_array(item_shingles(F.col("words"), F.xxhash64))
    partitioned = items.select("item", hashes.alias("hashes")).where("hashes is not null") \
        .withColumn("sketch", F.slice("hashes", 1, sketch_size))
    return partitioned.select("item", F.explode("sketch").alias("shingle"),
                              F.ceil(F.size("sketch") * CANDIDATE_SHARE).alias("least"))


def find_contamination(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT,
                       sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id, text_hash, item_id, containment, n_shingles`` for every
    document and item of which the document holds at least ``min_containment``
    of the distinct five-word shingles.  An item of fewer words is found where
    they stand one after another; an item of one common word is thus found in
    many documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Case and punctuation do not count.

    Items without a word, null ones included, are never found.  Rows that share
    an id are told apart by their texts, and repeated rows give one result.  An
    empty table on either side gives an empty table.
    """
    known = items.select(F.struct("item_id", F.xxhash64("text").alias("hash")).alias("item"),
                         plain_words(F.col("text")).alias("words")).distinct()
    # Documents are cut only into runs as long as some item needs.
    lengths = known.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).where("n > 0").distinct()
    sizes = sorted(r["n"] for r in lengths.collect()) or [SHINGLE_WORDS]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    split = texts.select("doc_id", "text_hash", plain_words(F.col("text")).alias("words"))
    hashed = split.select("doc_id", "text_hash",
                          F.explode(text_shingles(F.col("words"), sizes, F.xxhash64)).alias("shingle"))
    sketches = checkpointed(item_sketches(known, sketch_size), "sketches")
    candidates = checkpointed(
        hashed.join(broadcast_if_small(sketches), "shingle")
        .groupBy("doc_id", "text_hash", "item").agg(F.count("*").alias("held"), F.max("least").alias("least"))
        .where("held >= least").select("doc_id", "text_hash", "item"), "candidates")

    suspects = candidates.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    exact = texts.join(broadcast_if_small(suspects), same, "left_semi") \
        .select("doc_id", "text_hash", plain_words(F.col("text")).alias("words")) \
        .select("doc_id", "text_hash", F.explode(text_shingles(F.col("words"), sizes, joined)).alias("shingle"))
    whole = known.select("item", item_shingles(F.col("words"), joined).alias("all")) \
        .select("item", F.size("all").alias("n_shingles"), F.explode("all").alias("shingle"))
    held = exact.join(broadcast_if_small(whole), "shingle") \
        .groupBy("doc_id", "text_hash", "item", "n_shingles").agg(F.count_distinct("shingle").alias("held")) \
        .withColumn("containment", F.col("held") / F.col("n_shingles")) \
        .where(F.col("containment") >= min_containment)
    pair = candidates.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("item").alias("candidate"))
    return held.join(pair, same & F.col("item").eqNullSafe(F.col("candidate")), "left_semi") \
        .select("doc_id", "text_hash", "item.item_id", "containment", "n_shingles")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item."""
    found = find_contamination(docs, items).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    return rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash")), "left_anti") \
        .select("row.*")


def benchmark_decontamination(spark, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items they hold."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "containment", "n_shingles")
