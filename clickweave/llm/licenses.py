"""Licence scan: which licence notices a text holds, and where.

The notices are indexed as one generalised suffix automaton over their words.
Reading a text word by word gives its matching statistics: at every word, the
longest run ending there that also stands in some notice.  Runs that cannot be
extended are chained, in order, into spans of a notice, so that each chain
covers as much of it as possible.  A span is reported when that is enough and the
words that tell the notice from those of other licences stand in it.  Short exact
phrases are found at every place where all their words stand.
"""

from __future__ import annotations

from bisect import bisect

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import map_texts

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening notices of common licences: label, text, and the words that set the
#: licence apart from others with much the same notice.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software", ()),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                 "file except in compliance with the License. You may obtain a copy of the License at",
     ("apache license version 2",)),
    ("gpl-3", "licensed under the GNU General Public License, version 3",
     ("gnu general public license version 3",)),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of "
              "the GNU General Public License as published by the Free Software Foundation, either "
              "version 3 of the License, or (at your option) any later version.",
     ("gnu general public license", "version 3")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", ()),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     ("mozilla public license v 2",)),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ("attribution noncommercial 4",)),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ("attribution sharealike 4",)),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
     ("attribution 4",)),
]

#: Maps A-Z to a-z, keeps a-z, 0-9 and all bytes of non-ASCII characters, and
#: turns everything else into a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

RESULT = pa.schema([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()),
    ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                  ("last_word", pa.int64()), ("coverage", pa.float64())]))),
    ("score", pa.float64())])


class NoticeAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, notices: list[list[str]]):
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for n in notices for w in n}))}
        self.length, self.link, self.step = [0], [-1], [{}]
        #: Per state: notice -> all places in it where the state's words end.
        self.ends: list[dict[int, list[int]]] = [{}]
        reached = []
        for k, notice in enumerate(notices):
            state = 0
            for end, word in enumerate(notice, 1):
                state = self._extend(state, self.vocabulary[word])
                reached.append((state, k, end))
        for state, k, end in reached:
            while state > 0:
                self.ends[state].setdefault(k, []).append(end)
                state = self.link[state]

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, parent: int, word: int, child: int) -> int:
        """The state for the shorter strings of ``child``, which now also end
        elsewhere."""
        copy = self._new(self.length[parent] + 1, self.link[child], dict(self.step[child]))
        self.link[child] = copy
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        child = self.step[last].get(word)
        if child is not None:
            return child if self.length[child] == self.length[last] + 1 else self._split(last, word, child)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            child = self.step[last][word]
            self.link[new] = (child if self.length[child] == self.length[last] + 1
                              else self._split(last, word, child))
        return new

    def walk(self, words: list[str]) -> int:
        state = 0
        for w in words:
            state = self.step[state][self.vocabulary[w]]
        return state


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _scanner(phrases: dict[str, str], notices: list[tuple[str, str, tuple[str, ...]]], min_run: int,
             max_gap: int, min_coverage: float):
    texts = [(label, [w.decode() for w in words_of(t.encode())])
             for label, t in [*((v, k) for k, v in phrases.items()), *((label, t) for label, t, _ in notices)]]
    marks = dict(enumerate(([b" %b " % m.encode() for m in marks] for _, _, marks in notices), len(phrases)))
    automaton = NoticeAutomaton([words for _, words in texts])
    vocabulary = {w.encode(): i for w, i in automaton.vocabulary.items()}
    length, link, step = automaton.length, automaton.link, automaton.step
    # Phrases count as a whole only, so no chain leads through them.
    ends = [{k: places for k, places in e.items() if k in marks} for e in automaton.ends]
    # Per state: the phrases that its strings end with, longest strings of all suffix states included.
    whole = {automaton.walk(texts[k][1]): k for k in range(len(phrases))}
    closing: list[list[tuple[int, str]]] = []
    for state in range(len(length)):
        found, s = [], state
        while s > 0:
            if s in whole:
                found.append((len(texts[whole[s]][1]), texts[whole[s]][0]))
            s = link[s]
        closing.append(found)

    def chain(runs: list[tuple[int, int, int]], words: list[bytes]) -> tuple[list[dict], float]:
        """Spans of notices in ``words`` from runs (text end, words, state) in text
        order, and the best coverage of any notice."""
        # Per notice: (words covered, text start, text end, notice end) of the best chain to each run.
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        near: dict[int, int] = {}  # the first chain that may still be extended
        for end, n, state in runs:
            for k, places in ends[state].items():
                known = chains.setdefault(k, [])
                first = near.get(k, 0)
                # Runs start in text order, so what is too far back now stays so.
                while first < len(known) and end - n - known[first][2] > max_gap:
                    first += 1
                near[k] = first
                before = known[first:]
                for at in places:
                    known.append(max([(n, end - n, end, at)] + [
                        (covered + min(n, at - notice_end, end - text_end), start, end, at)
                        for covered, start, text_end, notice_end in before if at > notice_end]))
        spans, best = [], 0.0
        for k, known in chains.items():
            size = len(texts[k][1])
            taken: list[tuple[int, int]] = []
            for covered, start, end, _ in sorted(known, key=lambda x: (-x[0], x[2], -x[1])):
                enough = covered >= min_coverage * size
                if not enough and covered <= best * size:
                    break
                if marks[k]:
                    span = b" %b " % b" ".join(words[start:end])
                    if not all(m in span for m in marks[k]):
                        continue
                best = max(best, min(1.0, covered / size))
                if not enough:
                    break
                i = bisect(taken, (start, end))
                if (i and taken[i - 1][1] > start) or (i < len(taken) and taken[i][0] < end):
                    continue
                taken.insert(i, (start, end))
                spans.append({"label": texts[k][0], "first_word": start, "last_word": end - 1,
                              "coverage": min(1.0, covered / size)})
        return sorted(spans, key=lambda x: (x["first_word"], x["label"], x["last_word"])), best

    def scan(text: bytes) -> tuple:
        words = words_of(text)
        runs, places, labels = [], [], set()
        state = run = 0
        before = -1
        for i, word in enumerate(map(vocabulary.get, words)):
            if word is None:
                continue
            if i != before + 1 and run:
                if run >= min_run:
                    runs.append((before + 1, run, state))
                state = run = 0
            before = i
            if word not in step[state]:
                if run >= min_run:
                    runs.append((i, run, state))
                while state and word not in step[state]:
                    state = link[state]
                    run = length[state]
            state = step[state][word]  # every word of the vocabulary leaves the root
            run += 1
            for n, label in closing[state]:
                if run >= n:
                    places.append(i + 1 - n)
                    labels.add(label)
        if run >= min_run:
            runs.append((before + 1, run, state))
        spans, best = chain(runs, words) if runs else ([], 0.0)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                sorted(labels), sorted(labels | {s["label"] for s in spans}), spans,
                1.0 if places else best)

    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str, tuple[str, ...]]] = NOTICES, min_run: int = 3,
                  max_gap: int = 8, min_coverage: float = 0.6) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) with the licence notices of its whole text.

    ``phrases`` are found at every place where their words stand one after
    another.  ``notices`` are reported as spans: runs of at least ``min_run``
    words, at most ``max_gap`` words apart and in the notice's order, that
    cover ``min_coverage`` of the notice and hold its marks, word for word.
    ``score`` is 1 if a phrase was found, else the best coverage of any notice
    by a chain with its marks.

    A null or empty text has no words and no labels, and scores 0.  Repeated
    rows each get their own result; an empty table gives an empty table.
    """
    return map_texts(docs.select("doc_id", "text"),
                     lambda: _scanner(phrases, notices, min_run, max_gap, min_coverage), RESULT)


def license_scan(spark, tables: str) -> DataFrame:
    """Licence labels of every document."""
    found = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "spans")
