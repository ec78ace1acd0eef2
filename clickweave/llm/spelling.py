"""Spelling variants: words of a corpus that one edit turns into a commoner word.

A single edit leaves the first or the last half of a word as it is.  Words that
share such a half form a group, and each group is a sorted list.  Every word of
the group walks down that list with the edit matrix between itself and the
list's words, of which only three cells a row can hold one edit or less.  Words
next to each other in the list share a prefix, so they share its rows too, and
once all cells of a row exceed one edit, all words with that prefix are skipped.

Groups are cut further at the next half of what is left of their words until
none is larger than a task may hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import small_batches
from clickweave.session import checkpointed, ship_code

#: Runs of these letters are words; A-Z are lower-cased before.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Different words that a task counts before it passes them on.
HELD_WORDS = 300_000
#: Words that a task compares with each other at most.  A group whose words
#: differ in two letters or fewer is never cut, so this must be more than the
#: square of the number of letters.
GROUP_WORDS = 50_000
#: Rows that a task looks at at a time, and words that walk down the list together.
ROWS, WALKERS = 20_000, 4_096


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters
    stands in ``text``, if that is ``min_count`` times or more.  A null text has
    no words; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()

        def told() -> pa.RecordBatch:
            kept = [(w, n) for w, n in words.items() if len(w) >= min_letters]
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                words.update(LETTERS.findall(text.lower().decode("utf-8", "replace")))
                if len(words) > HELD_WORDS:
                    yield told()
        yield told()

    ship_code()
    small_batches(docs.sparkSession)
    return docs.where("text is not null").select(F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def halved(rows: DataFrame) -> DataFrame:
    """``rows`` (``key``, ``rest``, ``word``, ``n``) with a half of ``rest`` moved
    to ``key``: once the first, once the last.  Two rows of one key whose rests
    are one edit apart share one of the new keys at least.

    The half is that of the longer of the two rests, less one letter, so a rest
    of an even length is cut in two ways: as the longer and as the shorter."""
    size, half = F.length("rest"), F.col("half")
    cuts = rows.withColumn("half", F.explode(F.array_distinct(F.array(F.expr("greatest(length(rest) - 1, 0) div 2"), F.expr("length(rest) div 2")))))
    first = F.struct(F.concat("key", half, F.lit("<"), F.substring("rest", F.lit(1), half)).alias("key"),
                     F.substring("rest", half + 1, size).alias("rest"))
    last = F.struct(F.concat("key", half, F.lit(">"), F.substring("rest", size - half + 1, half)).alias("key"),
                    F.substring("rest", F.lit(1), size - half).alias("rest"))
    return cuts.select(F.explode(F.when(half > 0, F.array(first, last)).otherwise(F.array(first))).alias("cut"), "word", "n") \
        .select("cut.*", "word", "n")


def one_edit_apart(rests: pa.StringArray, new_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings and of those one edit from them in the same group.
    Groups follow each other, ``new_group`` marks their first strings, and each
    is sorted and holds no string twice."""
    size = pc.utf8_length(rests).to_numpy()
    letters = np.frombuffer(("".join(rests.to_pylist()) + "\0").encode("utf-32-le"), np.uint32)
    start = np.cumsum(size) - size

    def letter(row: np.ndarray, place: int) -> np.ndarray:
        there = (place >= 0) & (place < size[row])
        return np.where(there, letters[np.where(there, start[row] + place, -1)], 0)

    # Letters that each string shares with the one before it; none of another group.
    shared = np.where(new_group, -1, 0)
    same = np.flatnonzero(~new_group)
    depth = 0
    while len(same):
        same = same[(np.minimum(size[same], size[same - 1]) > depth)]
        same = same[letter(same, depth) == letter(same - 1, depth)]
        depth += 1
        shared[same] = depth

    first = np.flatnonzero(new_group)
    group = np.cumsum(new_group) - 1
    last = np.append(first[1:], len(size))
    branches: list[np.ndarray] = []
    found = []
    for block in range(0, len(size), WALKERS):
        walker = np.arange(block, min(block + WALKERS, len(size)))
        # Each range of the list has the letters read so far in common.
        low, high = first[group[walker]], last[group[walker]]
        # The cells of its row: edits from those letters to one letter less of the walker, as many, and one more.
        less, equal, more = np.full(len(walker), 2), np.zeros(len(walker), int), np.ones(len(walker), int)
        depth = 0
        while len(walker):
            ends = size[low] == depth
            beyond = size[walker] - depth
            edits = np.select([beyond == -1, beyond == 0, beyond == 1], [less, equal, more], 2)
            hit = ends & (edits == 1)
            found.append((walker[hit], low[hit]))
            low = low + ends
            open_ = low < high
            walker, low, high, less, equal, more = (x[open_] for x in (walker, low, high, less, equal, more))
            if len(branches) == depth:
                branches.append(np.flatnonzero(shared <= depth))
            starts = branches[depth]
            begin, end = np.searchsorted(starts, low, "right"), np.searchsorted(starts, high, "left")
            times = end - begin + 1
            parent = np.repeat(np.arange(len(walker)), times)
            place = np.arange(len(parent)) - np.repeat(np.cumsum(times) - times, times)
            at = begin[parent] + place
            new_low = np.where(place == 0, low[parent], starts[np.maximum(at - 1, 0)])
            new_high = np.where(place == times[parent] - 1, high[parent], starts[np.minimum(at, len(starts) - 1)])
            walker, low, high = walker[parent], new_low, new_high
            read = letter(low, depth)
            old_less, old_equal, old_more = less[parent], equal[parent], more[parent]
            less = np.minimum(old_less + (letter(walker, depth - 1) != read), old_equal + 1)
            equal = np.minimum(np.minimum(old_equal + (letter(walker, depth) != read), old_more + 1), less + 1)
            more = np.minimum(old_more + (letter(walker, depth + 1) != read), equal + 1)
            depth += 1
            near = np.minimum(np.minimum(less, equal), more) <= 1
            walker, low, high, less, equal, more = (x[near] for x in (walker, low, high, less, equal, more))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` of rows sorted by key and rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            if sum(map(len, waiting)) < ROWS:
                continue
        if not waiting:
            return
        rows = pa.Table.from_batches(waiting).combine_chunks()
        key = rows["key"]
        new = np.append(True, pc.not_equal(key[1:], key[:-1]).to_numpy())
        # The last group may go on in the next batch.
        whole = len(rows) if batch is None else int(np.flatnonzero(new)[-1])
        waiting = rows.slice(whole).to_batches()
        alone = new[:whole] & np.append(new, True)[1:whole + 1]
        compared = rows.slice(0, whole).filter(pa.array(~alone)).combine_chunks()
        if len(compared):
            a, b = one_edit_apart(compared["rest"].chunk(0), new[:whole][~alone])
            yield pa.RecordBatch.from_arrays(
                [compared["word"].chunk(0).take(pa.array(a)), compared["word"].chunk(0).take(pa.array(b)),
                 compared["n"].chunk(0).take(pa.array(b))], names=["word", "near", "near_n"])


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (``word``, ``n``) with
    every other that is one edit away.  A pair may come twice."""
    rows = halved(words.select(F.lit("").alias("key"), F.col("word").alias("rest"), "word", "n"))
    groups = []
    while True:
        large = checkpointed(rows.groupBy("key").agg(F.count("*").alias("rows"), F.max(F.length("rest")).alias("letters"))
                             .where((F.col("rows") > group_words) & (F.col("letters") > 2)).select("key"), "large")
        if large.isEmpty():
            groups.append(rows)
            break
        groups.append(rows.join(large, "key", "left_anti"))
        rows = halved(rows.join(large, "key"))
    every = groups[0]
    for more in groups[1:]:
        every = every.unionByName(more)
    ship_code()
    return every.repartition("key").sortWithinPartitions("key", "rest").mapInArrow(_compare, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 2, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words``
    (``word``, ``n``; each word once).

    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    letter.  ``form`` is the commonest of them (of equally common ones the first
    in code-point order), if it is at least ``times`` as common as the word,
    which should be more than one; ``form_n`` is how common.  ``root`` is where
    following forms ends: the word itself if it has none.

    Null words are left out, other columns are ignored, and an empty table gives
    an empty table.
    """
    words = checkpointed(words.where("word is not null and n is not null").select("word", "n"), "words")
    # Rows of a word stay together for both steps.
    near = near_words(words, group_words).repartition("word").distinct().groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    common = -F.col("top.less") >= times * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("top.less")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles how many forms a word has followed.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                          F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
