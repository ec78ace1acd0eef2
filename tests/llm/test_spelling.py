"""Spelling variants against a version that compares every word with every other."""

import random

import pytest

from clickweave.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(words):
    found = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        top = min(near, key=lambda v: (-words[v], v), default=None)
        found[w] = (top if near and words[top] >= 2 * n else None, len(near))
    rows = []
    for w, (form, near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.append((w, form, root, words[w], near, words[form] if form else None))
    return sorted(rows)


@pytest.mark.parametrize("group_words", [50_000, 30], ids=["whole groups", "groups cut further"])
def test_variants_equal_those_of_all_pairs(spark, group_words):
    chance = random.Random(7)
    # made-up words of few letters, so that many are close
    words = {"".join(chance.choice("abé") for _ in range(chance.choice([1, 2, 5, 6, 6, 7, 8, 11]))): int(3 ** chance.uniform(1, 9))
             for _ in range(900)}
    df = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 5, "x")], "word string, n long, form string")
    got = sorted(tuple(r) for r in spelling_variants(df.repartition(3), group_words=group_words).collect())
    assert got == brute(words)
    assert sum(r[4] for r in got) > 1000


def test_words_of_odd_texts(spark):
    # made-up texts: null, empty, one very long word, and repeated rows
    long = "z" * 200_000
    rows = [(1, "Ünder UNDER under, under÷x"), (1, "Ünder UNDER under, under÷x"), (2, None), (3, ""), (4, f"{long} {long} {long}é"), (None, long)]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, n long")
    counts = word_counts(docs)
    assert {r.word[:9]: r.n for r in counts.collect()} == {"under": 4, "z" * 9: 3}
    assert {r.word[:9]: r.n_near for r in spelling_variants(counts).collect()} == {"under": 0, "z" * 9: 0}
    assert spelling_variants(word_counts(docs.limit(0))).collect() == []
