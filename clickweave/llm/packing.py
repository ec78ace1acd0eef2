"""Packs tokenized documents into training sequences of a fixed size.

Which lengths go together depends only on how many pieces there are of each
length, so the plan is made from a histogram of at most ``capacity`` numbers.
Lengths are combined with one, two or three others that fill their sequence
exactly, found by looking up the missing length among the available ones; what
has no exact complement is packed by best fit.  The pieces themselves never
move: each finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from clickweave.llm.common import small_batches
from clickweave.session import checkpointed, ship_code

CAPACITY = 2048
END_ID = 0
#: Words whose ids a worker remembers at a time.
CACHED_WORDS = 1_000_000

#: A full stop or comma that follows another mark, and may form one token with it.
#: The lower case of İ ends with a mark.
AFTER_MARK = re.compile(r"(?:[^\w\s]|[_İ])[.,]\s")
#: The same for bytes, where every character above ASCII counts as a mark.
AFTER_MARK_BYTES = re.compile(AFTER_MARK.pattern.encode())

#: Runs of equal lengths in one sequence: (length, how many).
Fill = list[tuple[int, int]]


#: Tells whether a tokenizer drops white space and never joins what it separates.
PROBE = b"One  two,\tthree. (Four) five-six: it's  7.5.\n\n\xc3\x89t\xc3\xa9, \xe6\xbc\xa2\xe5\xad\x97 end. "


class WordIds:
    """Token ids of texts.  For tokenizers that drop white space and never join
    what it separates, every word is tokenized once and looked up after that;
    with any other, whole texts are tokenized.

    ``shared`` holds the tokenizer's file and keeps what was learned, so it
    serves all tasks that a worker runs."""

    def __init__(self, shared: dict):
        from tokenizers import Tokenizer
        if "tokenizer" not in shared:
            shared["tokenizer"] = Tokenizer.from_str(shared["file"])
            shared["ids"] = {}
        self.tokenizer, self.ids = shared["tokenizer"], shared["ids"]
        if "by_word" not in shared:
            shared["by_word"] = self._of_words(PROBE) == self._of_text(PROBE)
        self.by_word = shared["by_word"]

    def _learn(self, words: list[str]) -> None:
        """Tokenizes many words as one text and tells them apart by where
        their tokens start."""
        for at in range(0, len(words), 1000):
            group = words[at:at + 1000]
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            data = np.array(found.ids, "<u4").tobytes()
            starts = np.cumsum([0] + [len(w) + 1 for w in group])
            ends = np.searchsorted(np.fromiter((o[0] for o in found.offsets), np.int64, len(found.ids)), starts).tolist()
            for word, first, last in zip(group, ends, ends[1:]):
                self.ids[word.encode()] = data[4 * first:4 * last]

    def __call__(self, text: bytes) -> bytes:
        return self._of_words(text) if self.by_word else self._of_text(text)

    def _of_text(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _of_words(self, text: bytes) -> bytes:
        if not AFTER_MARK_BYTES.search(text) or not AFTER_MARK.search(text.decode()):
            # After a letter or digit, a closing full stop or comma is a token of its own.
            text = text.replace(b", ", b" , ").replace(b". ", b" . ").replace(b".\n", b" .\n")
        words = text.split()
        found = list(map(self.ids.get, words))
        if None in found:
            if len(self.ids) > CACHED_WORDS:
                self.ids.clear()
                found = [None] * len(words)
            self._learn([w.decode() for w in {w for w, ids in zip(words, found) if ids is None}])
            found = map(self.ids.__getitem__, words)
        return b"".join(found)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids`` and their checksum ``ids_crc32``, with the number of
    the task that made them and their rank ``nth`` among its pieces of that
    length.  An end id closes every document; only documents of more than
    ``capacity`` ids are cut."""
    ship_code()
    small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        # A worker keeps its copy of a broadcast value from task to task.
        shared = docs.sparkSession.sparkContext.broadcast({"file": f.read()})
    names = ["piece", "start", "length", "ids_crc32", "nth", "task"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(shared.value)
        end = np.array([END_ID], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, of, parts = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = word_ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((piece, at // 4, n, zlib.crc32(part), seen[n], task))
                    seen[n] += 1
                    of.append(row)
                    parts.append(part)
            columns = zip(*rows) if rows else [()] * len(names)
            lengths = [len(p) // 4 for p in parts]
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(parts), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64()))]
                + [pa.array(c, pa.int64()) for c in columns] + [ids],
                names=["doc_id", *names, "ids"])

    source = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    schema = source.select("doc_id").schema
    for name in names:
        schema = schema.add(name, LongType())
    return source.mapInArrow(run, schema.add("ids", ArrayType(IntegerType())))


def _exact_fill(left: np.ndarray, gap: int, others: int) -> list[int] | None:
    """Up to ``others`` available lengths that add up to ``gap``: one if there
    is such a length, else a pair, else a triple."""
    if left[gap] > 0:
        return [gap]
    if others < 2:
        return None
    half = gap // 2
    pairs = np.minimum(left[1:half + 1], left[gap - 1:gap - half - 1:-1])
    if gap % 2 == 0 and half:
        pairs[-1] = left[half] // 2
    if len(pairs) and pairs.max() > 0:
        a = int(pairs.argmax()) + 1
        return [a, gap - a]
    if others < 3:
        return None
    for c in np.flatnonzero(left[:gap])[::-1].tolist():
        left[c] -= 1
        found = _exact_fill(left, gap - c, 2) if c < gap else None
        left[c] += 1
        if found and len(found) == 2:
            return [c, *found]
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Fill, int]]:
    """How to combine ``counts[length]`` pieces of each length: fills, and how
    many sequences are filled that way.  Every piece is used exactly once.

    Each step uses up a length or a kind of gap, so the plan stays small
    however many pieces there are.  Where long pieces are so many that exact
    fills take the short ones from them, best fit alone may need fewer
    sequences, and is taken then."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plain = _best_fit(left, capacity)
    plan: list[tuple[Fill, int]] = []
    if left[capacity]:
        plan.append(([(capacity, 1)], int(left[capacity])))
        left[capacity] = 0
    rest = np.zeros_like(left)
    for length in range(capacity - 1, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            fill = _exact_fill(left, capacity - length, 3)
            left[length] += 1
            if fill is None:
                rest[length], left[length] = left[length], 0
                break
            uses = {x: ([length] + fill).count(x) for x in [length, *fill]}
            times = min(int(left[x]) // k for x, k in uses.items())
            for x, k in uses.items():
                left[x] -= k * times
            plan.append((sorted(uses.items(), reverse=True), times))
    return min(plan + _best_fit(rest, capacity), plain, key=lambda p: sum(times for _, times in p))


def _best_fit(rest: np.ndarray, capacity: int) -> list[tuple[Fill, int]]:
    """Longest pieces first, each into the fullest sequence that has room."""
    open_by_gap: dict[int, list[tuple[Fill, int]]] = {}
    for length in range(capacity, 0, -1):
        n = int(rest[length])
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                per = capacity // length
                full, over = divmod(n, per)
                for k, times in ((per, full), (over, 1)):
                    if k and times:
                        open_by_gap.setdefault(capacity - k * length, []).append(([(length, k)], times))
                break
            fill, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            per = min(gap // length, n)
            used = min(times, n // per)
            if used < times:
                open_by_gap.setdefault(gap, []).append((fill, times - used))
            open_by_gap.setdefault(gap - per * length, []).append((fill + [(length, per)], used))
            n -= per * used
    return [x for group in open_by_gap.values() for x in group]


def _places(plan: list[tuple[Fill, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of a length go, by rank: (length, first rank, rank
    after the last, first sequence, pieces in each sequence, offset)."""
    used: dict[int, int] = {}
    places, sequence = [], 0
    for fill, times in plan:
        offset = 0
        for length, k in fill:
            first = used.get(length, 0)
            used[length] = first + k * times
            places.append((length, first, used[length], sequence, k, offset))
            offset += k * length
        sequence += times
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored) with its token ``ids``, its ``sequence_id`` and its
    ``offset`` there.  Sequences hold at most ``capacity`` ids, without gaps.

    A null or empty text is one piece that holds only the end id.  Repeated
    rows are packed as often as they come.  An empty table gives an empty
    table.
    """
    spark = docs.sparkSession
    pieces = checkpointed(tokenized_pieces(docs, tokenizer_file, capacity), "pieces")
    by_task = checkpointed(pieces.groupBy("length", "task").count(), "lengths")
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    places = spark.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "length bigint, first bigint, after bigint, sequence bigint, per bigint, offset bigint")
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    at = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places), "length").where("rank >= first and rank < after").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(at / F.col("per"))).alias("sequence_id"),
        (F.col("offset") + at % F.col("per") * F.col("length")).alias("offset"), "ids")


def packed_sequences(spark, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every document's pieces lie in the training sequences."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), file)
    return packed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                         "sequence_id", "offset")
