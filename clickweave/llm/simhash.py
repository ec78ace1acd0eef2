"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in at most ``d`` bits are found by equality alone.
The 64 bits are cut into ``d // 2 + 1`` segments, so that at least one segment
of such a pair differs by at most one bit.  Every segment is indexed once per
bit with that bit deleted: two segments that differ by at most one bit share
such a variant.  Fingerprints under the same variant are compared in full.

Only distinct fingerprints are indexed, so copies cost nothing, and a bucket
gives a spanning set of links rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import map_texts
from clickweave.llm.components import connected_components
from clickweave.session import checkpointed, ship_code

BITS = 64
#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints of one bucket that a task compares at a time.
BLOCK = 100_000
HASH_SEED = 42


def _fingerprinter(size: int):
    digest = xxhash.xxh64_intdigest

    def fingerprint(text: bytes) -> tuple[int]:
        words = text.lower().split()  # of bytes: only A-Z, only ASCII white space
        if not words:
            return (0,)
        if len(words) <= size:
            hashes = np.array([digest(b" ".join(words), HASH_SEED)], np.uint64)
        else:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate(([0], ends[:-size])).tolist()
            hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                                 np.uint64, len(starts))
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 65536):  # bounds the memory that one long text takes
            part = hashes[at:at + 65536].astype("<u8")
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        return (int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0]),)

    return fingerprint


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``text`` replaced by its 64-bit ``fingerprint``: a bit is
    set if it is set in more than half the hashes of the text's shingles.

    A text without a word has fingerprint zero.  Equal texts have equal ones, an
    empty table gives an empty table, and a column ``fingerprint`` of ``docs`` is
    replaced."""
    return map_texts(docs, lambda: _fingerprinter(shingle_words), pa.schema([("fingerprint", pa.int64())]))


def deletion_variants(fingerprint: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """The index keys of a fingerprint: each segment with each of its bits
    deleted in turn, tagged with the bit's place."""
    segments = max(2, max_distance // 2 + 1)
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys += [segment.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit((low + bit) << 32))
                 for bit in range(high - low)]
    return F.array(*keys)


def _spanning_links(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``values`` that are connected through steps
    of at most ``distance`` bits.  Each value looks only at those not yet
    reached, so a dense group takes few comparisons."""
    links, left = [], values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                new, left = left[near], left[~near]
                links.append((np.full(len(new), at), new))
                reached.extend(new)
    return links


def _linker(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by bucket; a bucket may span batches."""
        rest: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            keys, part, values = rows[0], rows[1], rows[2].view(np.uint64)
            starts = np.flatnonzero(np.concatenate(
                ([True], (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])))) if len(keys) else np.empty(0, np.int64)
            sizes = np.diff(np.append(starts, len(keys)))
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            links = [(values[pairs], values[pairs + 1])]
            for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                links += _spanning_links(values[at:at + n], distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[i] for x in links]).view(np.int64)) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            rest.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            last = rest[-1][:2, -1] if batch.num_rows else None
            if last is None or (rest[0][:2, 0] == last).all():
                continue
            rows = np.concatenate(rest, axis=1)
            end = len(rows[0]) - np.argmax(((rows[0] != last[0]) | (rows[1] != last[1]))[::-1])
            rest = [rows[:, end:]]
            yield linked(rows[:, :end])
        if rest:
            yield linked(np.concatenate(rest, axis=1))

    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all of ``distinct`` (``fingerprint``) that
    steps of at most ``max_distance`` bits connect.

    A bucket of more than ``block`` fingerprints is cut into blocks, and every
    two of its blocks are compared in a task of their own; all others stay
    whole."""
    ship_code()
    index = distinct.select(F.explode(deletion_variants(F.col("fingerprint"), max_distance)).alias("bucket"),
                            "fingerprint")
    large = checkpointed(index.groupBy("bucket").count().where(F.col("count") > block)
                         .select("bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "buckets")
    part = F.lit(0).cast("bigint")
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                             lambda i: (F.least(i, own) * F.col("blocks") + F.greatest(i, own)).cast("bigint"))
        index = index.join(large, "bucket", "left").withColumn(
            "part", F.explode(F.when(F.col("blocks").isNull(), F.array(part)).otherwise(others)))
    else:
        index = index.withColumn("part", part)
    return index.select("bucket", "part", "fingerprint") \
        .repartition("bucket", "part").sortWithinPartitions("bucket", "part") \
        .mapInArrow(_linker(max_distance), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id`` for every row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Texts are lower-cased (A-Z) and cut into words at ASCII white space.
    Fingerprints that differ in at most ``max_distance`` bits are linked, and a
    row's component is the smallest ``doc_id`` that links lead to, its own
    included.

    A text without a word has fingerprint zero and is linked like any other;
    one with fewer words than a shingle is one shingle.  Repeated rows share a
    component.  A null ``doc_id`` names a component only if all its rows have
    none.  An empty table gives an empty table.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = checkpointed(fingerprints(texts, shingle_words), "fingerprints")
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance)) \
        .withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the
    smallest ``doc_id`` stays, with all its columns.

    Rows without an id come after those with one; rows with equal ids are told
    apart by their text's hash, and of rows equal in both, one stays."""
    groups = checkpointed(near_duplicate_groups(docs, shingle_words, max_distance), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    # A group is named by its smallest id; groups without any id are told apart by their fingerprints.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("unnamed")]
    first = groups.groupBy("doc_id", "text_hash", *group).count() \
        .groupBy("component_id", "unnamed").agg(F.min(F.struct(order.alias("order"), "count")).alias("first")) \
        .select(F.col("first.order.doc_id").alias("first_id"), F.col("first.order.text_hash").alias("first_hash"),
                F.col("first.count").alias("copies")).distinct()
    first = checkpointed(first, "first")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        return rows.join(chosen, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")),
                         "left_semi")

    kept = rows_of(first.where("copies = 1")).select("row.*")
    repeated = first.where("copies > 1")
    if repeated.isEmpty():
        return kept
    one = rows_of(repeated).groupBy("id", "hash").agg(F.first("row").alias("row")).select("row.*")
    return kept.unionByName(one)


def simhash_near_duplicates(spark, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
