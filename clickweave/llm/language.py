"""Language identification from the letter groups of words.

Every run of two to four bytes inside a word, its edges included, is hashed to
an embedding.  A text is the average of its embeddings, and a linear softmax
turns that into languages.  Embeddings and softmax are trained together by
stochastic gradient descent.  A temperature fitted on texts kept from training
makes the probabilities honest.  A text is rejected if its two best languages
are too close.  How close that is comes from models that never saw some of the
languages: it is what best tells texts of those from texts of the others.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import fold, map_texts

BUCKETS = 1 << 15
WIDTH = 16
#: Most training texts of one language.
MAX_PER_LANGUAGE = 1000
#: Share of right answers among the texts that are not rejected.
PRECISION = 0.99
#: Models fitted without some of the languages, at most.
LEFT_OUT_FITS = 4
UNKNOWN = "und"
#: Bytes looked at together; longer texts are read in parts.
PART = 1 << 19

#: Lower-cases A-Z and keeps letters and bytes above ASCII; the rest divides words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or (not text.isascii() and any(c.isalpha() for c in text.decode(errors="ignore")))


def subwords(text: bytes):
    """Buckets of the text's subwords, part by part."""
    clean = b" " + b" ".join(text.translate(LETTERS).split()) + b" "
    for at in range(0, len(clean) - 1, PART):
        b = np.frombuffer(clean[at:at + PART + 3], np.uint8).astype(np.uint32)
        space = b == 32
        # Subwords may start or end with the edge of a word, but not span it.
        h, inside = b, np.ones(len(b), bool)
        for n in (2, 3, 4):
            if len(b) < n:
                break
            if n > 2:
                inside = inside[:-1] & ~space[n - 2:-1]
            else:
                inside = inside[:-1]
            h = h[:-1] * np.uint32(0x01000193) ^ b[n - 1:]
            mixed = h * np.uint32(0x9E3779B1)
            yield (mixed[:PART][inside[:PART]] >> np.uint32(17)).astype(np.int32)


def subword_counts(text: bytes) -> tuple[list[int], list[int]]:
    counts = np.zeros(BUCKETS, np.int64)
    for part in subwords(text):
        counts += np.bincount(part, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used.tolist(), counts[used].tolist()


class LinearModel:
    """Logits of languages, from the average of a text's subwords."""

    def __init__(self, rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.5, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = sorted({r[0] for r in rows})
        target = {x: i for i, x in enumerate(self.languages)}
        embeddings = rng.normal(0, 0.3, (BUCKETS, WIDTH))
        softmax, bias = np.zeros((WIDTH, len(target))), np.zeros(len(target))
        rows = [rows[i] for i in rng.permutation(len(rows))]
        kept = max(1, len(rows) // 5) if len(rows) >= 10 else 0
        held, train = rows[:kept], rows[kept:]
        total = epochs * len(train)
        for t in range(total):
            language, used, weight = train[int(t % len(train))]
            step = rate * (1 - t / total)
            mean = weight @ embeddings[used]
            p = _softmax(mean @ softmax + bias)
            p[target[language]] -= 1
            embeddings[used] -= 5 * step * np.outer(weight, softmax @ p)
            softmax -= step * np.outer(mean, p)
            bias -= 0.1 * step * p
        # Averaging and the softmax are linear, so each subword carries its own logits.
        self.logits, self.bias = (embeddings @ softmax).astype(np.float32), bias
        #: Texts that were not trained on, if there are enough.
        self.held = held or train

    def of_rows(self, rows) -> np.ndarray:
        return np.array([w @ self.logits[u] + self.bias for _, u, w in rows])


class LanguageModel(LinearModel):
    def __init__(self, rows: list[tuple[str, np.ndarray, np.ndarray]]):
        super().__init__(rows)
        self.temperature, precise = self._calibrate()
        self.least_lead = max(precise, self._lead_of_known(rows))
        del self.held

    def _calibrate(self) -> tuple[float, float]:
        """The temperature, and the least lead at which answers are precise."""
        logits = self.of_rows(self.held)
        truth = np.array([self.languages.index(x) for x, _, _ in self.held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 60), key=loss)
        lead, right = _lead(logits), logits.argmax(1) == truth
        order = np.argsort(-lead, kind="stable")
        good = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= PRECISION
        last = int(np.flatnonzero(good).max()) if good.any() else 0
        return float(temperature), 0.0 if last == len(order) - 1 else float(lead[order[last]])

    def _lead_of_known(self, rows) -> float:
        """The lead that best tells texts of known languages from others."""
        if len(self.languages) == 1:
            return 0.0
        known, strange = [], []
        if len(self.languages) == 2:
            # None can be left out; texts with their subwords exchanged stand in for another language.
            other = np.random.default_rng(5).permutation(BUCKETS)
            known.append(_lead(self.of_rows(self.held)))
            strange.append(_lead(self.of_rows([(x, other[u], w) for x, u, w in self.held])))
        else:
            fits = min(LEFT_OUT_FITS, len(self.languages))
            for i in range(fits):
                left_out = set(self.languages[i::fits])
                model = LinearModel([r for r in rows if r[0] not in left_out])
                known.append(_lead(model.of_rows(model.held)))
                strange.append(_lead(model.of_rows([r for r in rows if r[0] in left_out])))
        known, strange = np.sort(np.concatenate(known)), np.sort(np.concatenate(strange))
        seen = np.unique(np.concatenate([[0.0], known, strange]))
        between = (seen[1:] + seen[:-1]) / 2
        told = np.searchsorted(strange, between) / len(strange) - np.searchsorted(known, between) / len(known)
        return float(between[told.argmax()]) if len(between) else 0.0

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        if not has_letter(text):
            return UNKNOWN, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for part in subwords(text):
            total += self.logits[part].sum(0, dtype=np.float64)
            n += len(part)
        logits = total / max(n, 1) + self.bias
        p = _softmax(logits / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(_lead(logits) >= self.least_lead)


def _lead(logits: np.ndarray) -> np.ndarray:
    """How far the best logit is above the second; a single one has no rival."""
    if logits.shape[-1] < 2:
        return np.full(logits.shape[:-1], np.inf)
    top = np.sort(logits, -1)
    return top[..., -1] - top[..., -2]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_languages(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel | None:
    """A model fitted on ``docs`` (``doc_id``, ``text``, ``lang``): a sample of
    about ``max_per_language`` whole texts of each language, chosen by hash.
    Rows without a language or a text are not used; without any there is no
    model."""
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    counted = map_texts(sample.select("lang", "text"), lambda: subword_counts,
                        pa.schema([("used", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))
    rows = [(r["lang"], np.array(r["used"], np.int32), np.array(r["n"], float) / sum(r["n"]))
            for r in counted.toLocalIterator() if r["used"]]
    return LanguageModel(sorted(rows, key=lambda r: (r[0], len(r[1]), r[1].sum(), r[2].max()))) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred``, its probability
    ``score`` and ``accepted``.

    Whole texts are read.  A text that is null or has no letter is ``und``
    with score 0 and never accepted; so is every text without a model.  A text
    in a language that the model does not know is not accepted either, but a
    model of a single language cannot tell others from it.
    Repeated rows are treated alike; an empty table gives an empty table.
    Columns of ``docs`` named like the new ones are replaced."""
    def setup():
        return model.predict if model else lambda text: (UNKNOWN, 0.0, False)

    return map_texts(docs, setup, pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))


def language_ids(spark, tables: str) -> DataFrame:
    """Language of every document.  A third of the documents is held out from
    training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    trained = fold(F.col("doc_id"), 3) != 1
    model = fit_languages(docs.where(trained).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", (~trained).alias("held_out"), "lang_pred", "score", "accepted")
