import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm.chat import format_chats
from clickweave.llm.common import fold
from clickweave.llm.language import fit_languages, identify_languages, language_ids
from clickweave.llm.language_model import DEPTH, ByteModel, context_runs, corpus_counts, frequent_runs, score_texts
from clickweave.llm.quality import fit_quality, quality_scores, score_quality
from clickweave.llm.simhash import fingerprints

DOCS = "doc_id bigint, text string, lang string, score string"
ODD = [None, "", " \n ", "12 345 !!", "漢字", "x", "ab " * 120_000]


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null and text is not null")
    got = language_ids(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 100
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert sum(r.accepted for r in got) >= 0.98 * len(got)


def test_texts_of_an_unknown_language_are_rejected(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null and text is not null")
    trained = fold(F.col("doc_id"), 3) != 1
    for unknown in ("de", "fr"):
        model = fit_languages(docs.where(trained & (F.col("lang") != unknown)))
        got = identify_languages(docs.where(~trained).select("lang", "text"), model).collect()
        strange, clean = ([r.accepted for r in got if (r.lang == unknown) == x] for x in (True, False))
        assert len(strange) > 20 and sum(strange) <= 0.05 * len(strange)
        assert sum(clean) >= 0.98 * len(clean)


def test_languages_of_odd_texts(spark):
    # Made-up languages: each uses letters of its own.
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    known = spark.createDataFrame([(i, text("abcd" if i % 2 else "wxyz"), "left" if i % 2 else "right", "") for i in range(80)]
                                  + [(None, None, None, None), (90, None, "left", ""), (91, "abab", None, "")], DOCS)
    model = fit_languages(known)
    odd = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate([*ODD, "ABBA dada", "xyzzy"])], DOCS)
    got = {r.doc_id: r for r in identify_languages(odd.select("doc_id", "text"), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4 and not any(got[i].accepted for i in range(4))
    assert got[4].lang_pred in ("left", "right")
    assert (got[6].lang_pred, got[7].lang_pred, got[8].lang_pred) == ("left", "left", "right")
    assert all(0 <= r.score <= 1 for r in got.values())
    assert fit_languages(known.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(odd.select("doc_id", "text"), None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    got = quality_scores(spark, tables).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    assert len(bad) >= 5
    assert np.mean([a > b for a in good for b in bad]) >= 0.95
    assert sum(r.predicted == r.quality for r in got) >= 0.93 * len(got)


def test_quality_of_odd_texts(spark):
    odd = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(ODD)], DOCS)
    labels = spark.createDataFrame([(1, 1), (5, 1), (5, 0), (6, 1), (None, 1), (2, None)], "doc_id bigint, quality int")
    for model in (fit_quality(odd, labels), fit_quality(odd, labels.where("quality = 0")), fit_quality(odd.limit(0), labels)):
        got = score_quality(odd.select("doc_id", "text"), model).collect()
        assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)


def partial_matching(corpus, text):
    """Log10 probability of ``text``, one byte at a time."""
    follow = {}
    for t in corpus:
        t = b"\xff" * DEPTH + t + b"\xff"
        for i in range(DEPTH, len(t)):
            for d in range(DEPTH + 1):
                follow.setdefault(t[i - d:i], Counter())[t[i]] += 1
    text, total = b"\xff" * DEPTH + text + b"\xff", 0.0
    for i in range(DEPTH, len(text)):
        excluded = set()
        for d in range(DEPTH, -1, -1):
            seen = follow.get(text[i - d:i], {})
            left = {b: n for b, n in seen.items() if b not in excluded}
            if text[i] in left:
                total += math.log10(left[text[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
            excluded |= set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_byte_model_equals_partial_matching(spark):
    rng = random.Random(2)
    corpus = [" ".join(rng.choice(["the", "then", "there", "é", "on", "no"]) for _ in range(rng.randint(0, 40))).encode() for _ in range(30)]
    counts = corpus_counts(spark.createDataFrame([(t.decode(),) for t in corpus], "text string"))
    texts = corpus[:5] + [b"", b"the thorn", b"zebra zz", "漢字 then".encode(), bytes(range(128)).lower()]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id bigint, text string")
    runs = context_runs(counts)
    # How many runs a task holds changes no score, even if it holds none.
    for held in (10**6, 300, 0):
        top, whole = frequent_runs(runs, held)
        assert top.count() <= held and whole == (held == 10**6)
        got = {r.doc_id: r.score for r in score_texts(docs, counts, runs_held=held).collect()}
        for i, text in enumerate(texts):
            assert got[i] == pytest.approx(partial_matching(corpus, text), rel=1e-4), (held, text)
    assert ByteModel(*(np.empty(0, np.int64),) * 2).score(b"ab") == (pytest.approx(-3 * math.log10(256)), [])


def test_word_scores_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choice("the The of and é") + rng.choice(["", "x", "yz"]) for _ in range(rng.randint(1, 80))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)] + [(8, texts[8], None, "s")], DOCS)
    train = docs.where("doc_id % 3 <> 1")
    tokens = lambda t: (t or "").encode().lower().split() + [b""]
    c = Counter(w for i, t in [*enumerate(texts), (8, texts[8])] if i % 3 != 1 for w in tokens(t))
    total = sum(c.values())
    for frequent in (5, 1000):
        got = score_texts(docs.select("doc_id", "text"), corpus_counts(train), frequent).collect()
        assert len(got) == len(texts) + 1
        for r in got:
            w = tokens(texts[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in c for x in w), total)
            assert r.base_score == pytest.approx(sum(math.log10((c[x] + 1) / (total + len(c) + 1)) for x in w), rel=1e-9)
            assert r.score < 0
    empty = score_texts(docs.select("doc_id", "text"), corpus_counts(train.limit(0))).where("doc_id = 1").first()
    assert (empty.n_known, empty.train_tokens, empty.base_score) == (0, 0, 0)
    assert score_texts(docs.limit(0).select("doc_id", "text"), corpus_counts(train)).count() == 0


def test_folds_depend_on_the_id_alone(spark):
    import zlib
    rows = spark.range(50).select("id", fold(F.col("id"), 7).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 7 for r in rows)


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id bigint, text string, mine string")
    clash = lambda *names: docs.select("*", *[F.lit("old").alias(n) for n in names])
    got = score_quality(clash("score", "kept"), None)
    assert (got.columns, got.first()) == (["doc_id", "mine", "kept", "score"], (1, "x", "old", 0.5))
    got = identify_languages(clash("Score", "lang_pred", "accepted"), None)
    assert (got.columns, got.first()) == (["doc_id", "mine", "lang_pred", "score", "accepted"], (1, "x", "und", 0.0, False))
    got = score_texts(clash("row", "rare", "n_tokens", "score", "kept", "no"), corpus_counts(docs))
    assert got.columns == ["doc_id", "mine", "row", "rare", "kept", "no", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert got.first()[:8] == (1, "x", "old", "old", "old", "old", 3, 3)
    got = fingerprints(clash("fingerprint", "text_hash"))
    assert got.columns == ["doc_id", "mine", "text_hash", "fingerprint"] and got.first().fingerprint != "old"
    records = clash("layout", "formatted", "record_layout", "record_turns").withColumn("record", F.lit('{"prompt": "a", "completion": "b"}'))
    got = format_chats(records.drop("text")).first()
    assert (got.layout, got.record_layout, got.record_turns, got.mine) == ("prompt", "old", "old", "x")
