"""Log probabilities of texts under a byte model and a word model.

The byte model predicts by partial matching: the five bytes before a position
lead to a node of a context trie, with the counts of the bytes that followed
there.  A byte that never followed is predicted from a context shorter by one
after an escape, whose probability grows with the number of different bytes
seen, and what the longer context has already ruled out is excluded there.

The word model counts every word of the corpus.

All counts cover the whole corpus and lie in tables that grow with it.  Each task
looks up frequent words, and bytes after frequent contexts, by itself; all others
are joined.  So where a word or a context is looked up changes no score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import fold, map_texts, other_columns, small_batches
from clickweave.session import checkpointed, ship_code

#: Stands before the first and after the last byte of a text; UTF-8 never uses it.
EDGE = 255
#: Bytes of the longest context.
DEPTH = 5
#: Runs of a frequent context and the next byte that each task looks up by itself.
FREQUENT_RUNS = 3_000_000
#: Bytes looked at at a time.
PART = 1 << 20
#: Different words, and runs of bytes, that a task counts before it passes them on.
HELD_WORDS, HELD_RUNS = 300_000, 8_000_000
#: Frequent words that each task looks up by itself.
FREQUENT_WORDS = 100_000
#: Columns that :func:`score_texts` adds.
SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def _runs(text: bytes) -> Iterator[np.ndarray]:
    """The longest context and the next byte, as one number, at every place of
    a text, its end included."""
    whole = bytes([EDGE] * DEPTH) + text + bytes([EDGE])
    for at in range(0, len(whole) - DEPTH, PART):
        b = np.frombuffer(whole[at:at + PART + DEPTH], np.uint8).astype(np.int64)
        run = b[:-DEPTH]
        for i in range(1, DEPTH + 1):
            run = run << 8 | b[i:len(b) - DEPTH + i]
        yield run


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``word, run, n``: how often each word stands in ``text``, with the empty
    word for the end of a text, and how often each run of bytes does, as one
    number in ``run``."""
    ship_code()
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, size = Counter(), [], 0
        runs, times = np.empty(0, np.int64), np.empty(0, np.int64)

        def merged():
            new, n = np.unique(np.concatenate(waiting), return_counts=True)
            both, place = np.unique(np.concatenate([runs, new]), return_inverse=True)
            return both, np.bincount(place, np.concatenate([times, n])).astype(np.int64)

        def told(words, runs, n):
            return pa.RecordBatch.from_arrays([words, runs, pa.array(n, pa.int64())], names=["word", "run", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                text = text.lower()
                words.update(text.split())
                words[b""] += 1
                waiting += _runs(text)
                size += len(text)
                if size > 2 * PART:
                    runs, times = merged()
                    waiting, size = [], 0
                    if len(runs) > HELD_RUNS:
                        yield told(pa.nulls(len(runs), pa.binary()), pa.array(runs), times)
                        runs, times = runs[:0], times[:0]
                if len(words) > HELD_WORDS:
                    yield told(pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), list(words.values()))
                    words.clear()
        if waiting:
            runs, times = merged()
        yield told(pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), list(words.values()))
        yield told(pa.nulls(len(runs), pa.binary()), pa.array(runs), times)

    counted = docs.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")) \
        .mapInArrow(run, "word binary, run bigint, n bigint")
    return counted.groupBy("word", "run").agg(F.sum("n").alias("n"))


def context_runs(counts: DataFrame) -> DataFrame:
    """``depth, run, n``: how often each run of ``depth`` bytes and the next
    stands in the corpus, for every depth up to the longest context."""
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    return checkpointed(
        counts.where("run is not null").select(depth, "run", "n")
        .withColumn("run", F.expr("run & (shiftleft(1L, 8 * (depth + 1)) - 1)"))
        .groupBy("depth", "run").agg(F.sum("n").alias("n")), "runs")


def frequent_runs(runs: DataFrame, most: int = FREQUENT_RUNS) -> tuple[DataFrame, bool]:
    """``key, n``: the ``runs`` of the most frequent contexts, each with all its
    bytes, ``most`` at most, and whether these are all.  ``key`` is a run with
    the length of its context above bit 56.  A context is never less frequent than
    a longer one that ends with it, so those are kept too."""
    key = F.expr("run | shiftleft(cast(depth as bigint), 56)").alias("key")
    contexts = runs.groupBy("depth", F.shiftright("run", 8).alias("context")) \
        .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    # One row for each power of two that a context's count reaches.
    sizes = contexts.groupBy(F.floor(F.log2("total")).alias("power")).agg(F.sum("kinds").alias("runs")) \
        .orderBy(F.desc("power")).collect()
    held, least = 0, 0
    for size in sizes:
        held += size["runs"]
        if held > most:
            least = size["power"] + 1
            break
    if not least:
        return runs.select(key, "n"), True
    kept = contexts.where(F.col("total") >= 2 ** least).select("depth", "context")
    return runs.withColumn("context", F.shiftright("run", 8)).join(kept, ["depth", "context"]).select(key, "n"), False


def rare_run_logs(asked: DataFrame, runs: DataFrame) -> DataFrame:
    """``run, log``: the log10 probability, under the byte model of ``runs``, of
    the last byte of every ``asked`` ``run`` of the longest context.

    Goes from the shortest context to the longest.  Each step finds the values of
    a run next to those of the run that is shorter by one, which at most 256
    others share."""
    log = lambda x: F.log10(F.greatest(x, F.lit(1)))
    cut = lambda run, size: F.col(run).bitwiseAND((1 << 8 * size) - 1)
    shorter = runs.select((F.col("depth") + 1).alias("depth"), F.col("run").alias("end"), F.col("n").alias("shorter_n"))
    contexts = checkpointed(
        runs.withColumn("end", F.expr("run & (shiftleft(1L, 8 * depth) - 1)")).join(shorter, ["depth", "end"], "left")
        .groupBy("depth", F.shiftright("run", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.coalesce(F.sum("shorter_n"), F.lit(0)).alias("excluded")), "contexts")
    seen = runs.where("depth = 0").count()
    unseen = -float(np.log10(max(1, 256 - seen)))
    # ``log`` is what the last byte gets from this context, ``rest`` what it gets
    # beyond the context shorter by one, once that has been left by an escape.
    known = asked.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("run"), *[F.lit(None).cast("long").alias(c) for c in ("n", "total", "kinds")],
        F.lit(unseen).alias("log"), F.lit(unseen).alias("rest"))
    for depth in range(DEPTH + 1):
        here = asked.select(cut("run", depth + 1).alias("run")).distinct() \
            .select("run", F.shiftright("run", 8).alias("context"), cut("run", depth).alias("end")) \
            .join(runs.where(F.col("depth") == depth).select("run", "n"), "run", "left") \
            .join(contexts.where(F.col("depth") == depth).drop("depth"), "context", "left") \
            .join(known.select(F.col("run").alias("end"), *[F.col(c).alias(f"end_{c}") for c in known.columns[1:]]), "end", "left")
        more_kinds = F.coalesce(F.col("end_kinds") - F.col("kinds"), F.lit(0))
        room = log(F.col("end_total") - F.col("excluded") + more_kinds)
        escaped = F.when(F.col("end_n").isNotNull(), log(F.col("end_n")) - room) \
            .otherwise(F.when(more_kinds > 0, log(more_kinds) - room).otherwise(0) + F.col("end_rest"))
        whole = log(F.col("total") + F.col("kinds"))
        known = checkpointed(here.select(
            "run", "n", "total", "kinds",
            F.when(F.col("n").isNotNull(), log(F.col("n")) - whole)
            .when(F.col("total").isNotNull(), log(F.col("kinds")) - whole + escaped).otherwise(F.col("end_log")).alias("log"),
            escaped.alias("rest")), "rare_runs")
    return known.select("run", "log")


class Table:
    """Values by number, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        slot, left = self._first(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = keys[free]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
        self.values = [np.zeros(len(self.keys), np.float32) for _ in values]
        for held, given in zip(self.values, values):
            held[slot] = given

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every key, and whether it is there."""
        slot = self._first(keys)
        held = self.keys[slot]
        there = held == keys
        left = np.flatnonzero(~there & (held != -1))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[left]]
            there[left] = held == keys[left]
            left = left[(held != keys[left]) & (held != -1)]
        return slot, there


def _owner(key: np.ndarray) -> np.ndarray:
    """The context of a run, with the run's depth above bit 56."""
    return (key & ((1 << 56) - 1)) >> 8 | key >> 56 << 56


class ByteModel:
    """Log10 probabilities of bytes after their contexts."""

    def __init__(self, key: np.ndarray, n: np.ndarray, whole: bool = True):
        """Takes the result of :func:`frequent_runs`."""
        self.whole = whole
        order = np.argsort(key)
        key, n = key[order], n[order].astype(float)
        # Runs of one context stand together, so contexts come out sorted too.
        first = _owner(key[:-1]) != _owner(key[1:])
        starts = np.concatenate(([0], np.flatnonzero(first) + 1)) if len(key) else np.empty(0, np.int64)
        contexts, kinds = _owner(key[starts]), np.diff(np.append(starts, len(key)))
        total = np.add.reduceat(n, starts) if len(key) else n
        # What a context's bytes count for in the context shorter by one is excluded there.
        up = np.zeros(len(key))
        below = np.zeros(len(contexts), np.int64)
        for d in range(1, DEPTH + 1):
            low, high = np.searchsorted(key, [d << 56, d + 1 << 56])
            up[low:high] = n[np.searchsorted(key, key[low:high] & ((1 << 8 * d) - 1) | d - 1 << 56)]
            low, high = np.searchsorted(contexts, [d << 56, d + 1 << 56])
            below[low:high] = np.searchsorted(contexts, contexts[low:high] & ((1 << 8 * (d - 1)) - 1) | d - 1 << 56)
        excluded = np.add.reduceat(up, starts) if len(key) else up
        more_kinds = kinds[below] - kinds
        room = total[below] - excluded + more_kinds
        log = lambda x: np.log10(np.maximum(x, 1))
        open_up = more_kinds > 0
        all_ = log(total + kinds)
        n = log(n)
        self.runs = Table(key, n, n - np.repeat(all_, kinds))
        self.contexts = Table(contexts, log(kinds) - all_, np.where(open_up, -log(room), 0),
                              np.where(open_up, log(more_kinds) - log(room), 0))
        seen = int(np.searchsorted(key, 1 << 56))
        self.unseen = -float(np.log10(max(1, 256 - seen)))

    def score(self, text: bytes) -> tuple[float, list[tuple[int, int]]]:
        """The log10 probability of all bytes but those after contexts that may be
        rare ones, and how often each run of these stands in the text."""
        rare: list[np.ndarray] = []
        total = sum(self._score(run, rare) for run in _runs(text))
        if not any(map(len, rare)):
            return total, []
        runs, n = np.unique(np.concatenate(rare), return_counts=True)
        return total, list(zip(runs.tolist(), n.tolist()))

    def _score(self, run: np.ndarray, rare: list[np.ndarray]) -> float:
        total = 0.0
        escaped = np.zeros(len(run), bool)  # from a longer context, whose bytes are excluded now
        share = np.zeros(len(run), np.float32)  # of a count of one, after that escape
        again = np.zeros(len(run), np.float32)  # of another escape
        for depth in range(DEPTH, -1, -1):
            run = run & ((1 << 8 * (depth + 1)) - 1)
            slot, there = self.runs.find(run | depth << 56)
            found, far = slot[there], escaped[there]
            total += float(np.where(far, self.runs.values[0][found] + share[there], self.runs.values[1][found]).sum(dtype=np.float64))
            run, escaped, share, again = (x[~there] for x in (run, escaped, share, again))
            if not len(run):
                return total
            slot, known = self.contexts.find(run >> 8 | depth << 56)
            if depth == DEPTH and not self.whole:
                rare.append(run[~known])
                run, escaped, share, again, slot, known = (x[known] for x in (run, escaped, share, again, slot, known))
            first, share, next_again = (np.where(known, v[slot], 0) for v in self.contexts.values)
            total += float(np.where(escaped, again, first).sum(dtype=np.float64))
            escaped, again = known, next_again
        return total + len(run) * self.unseen


def score_texts(docs: DataFrame, counts: DataFrame, words_held: int = FREQUENT_WORDS,
                runs_held: int = FREQUENT_RUNS) -> DataFrame:
    """``docs`` (``text`` and any columns to keep) with ``text`` replaced by
    the scores under ``counts``, the result of :func:`corpus_counts`.
    ``words_held`` and ``runs_held`` bound the memory of a task and change no
    score.  A column of ``docs`` named like a score is replaced by it.

    Texts are lower-cased (A-Z); their tokens are words between ASCII white
    space and one end.  ``n_tokens`` counts them, ``n_known`` those that the
    corpus has, and ``train_tokens`` all tokens of the corpus.  ``base_score``
    is the log10 probability of the tokens with one added to every count, and
    ``score`` that of the bytes under the byte model.

    A null text is scored like an empty one: a single end.  With no corpus, all
    bytes are equally likely and every word is unknown.  Repeated rows are
    scored each; an empty table gives an empty table.
    """
    words = counts.where("word is not null")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = context_runs(counts)
    top_runs, whole = frequent_runs(runs, runs_held)
    # Each worker builds its model from these counts once.
    held_runs = top_runs.toArrow()
    shared = docs.sparkSession.sparkContext.broadcast({c: held_runs[c].to_numpy() for c in ("key", "n")})
    del held_runs
    top = words.orderBy(F.desc("n"), "word").limit(words_held).select("word", "n").toArrow()
    known = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist()))

    def setup():
        held = shared.value
        if "model" not in held:
            held["model"] = ByteModel(held.pop("key"), held.pop("n"), whole)
        model = held["model"]
        first = TaskContext.get().partitionId() << 33
        seen = [0]

        def score(text: bytes) -> tuple:
            text = text.lower()
            tokens = text.split()
            tokens.append(b"")
            found = list(map(known.get, tokens))
            missing = found.count(None)
            rare = list(Counter(t for t, x in zip(tokens, found) if x is None).items()) if missing else []
            seen[0] += 1
            return (first + seen[0], len(tokens), len(tokens) - missing, sum(x for x in found if x is not None) if missing else sum(found),
                    *model.score(text), rare)
        return score

    kept = other_columns(docs, ["text", *SCORES])
    scored = checkpointed(map_texts(docs.select(F.struct(*kept or [F.lit(0)]).alias("kept"), "text"), setup, pa.schema([
        ("row", pa.int64()), ("n_tokens", pa.int64()), ("n_frequent", pa.int64()), ("logs", pa.float64()),
        ("score", pa.float64()), ("rare_runs", pa.map_(pa.int64(), pa.int64())), ("rare", pa.map_(pa.binary(), pa.int64()))])), "scored")
    rare = scored.select("row", F.explode("rare").alias("word", "times")).join(words.select("word", "n"), "word") \
        .groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    joined = scored.drop("rare", "rare_runs").join(rare, "row", "left")
    if whole:
        joined = joined.withColumn("rare_score", F.lit(0.0))
    else:
        asked = scored.select("row", F.explode("rare_runs").alias("run", "times"))
        logs = rare_run_logs(asked.select("run").distinct(), runs)
        joined = joined.join(asked.join(logs, "run").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rare_score")), "row", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return joined.select(
        *[F.col("kept")[c].alias(c) for c in kept], "n_tokens", (F.col("n_frequent") + zero("n_rare")).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + zero("rare_score")).alias("score"))


def language_model_scores(spark, tables: str) -> DataFrame:
    """Log probabilities of every document.  A seventh of the documents is held
    out from the counts."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    counts = checkpointed(corpus_counts(docs.where(~held_out)), "counts")
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), counts)
