"""Text quality by positive-unlabelled learning.

Reviewed good texts are trusted; the rest of the web is unlabelled and holds
good and bad texts.  With the share of good texts estimated, the risk of a
classifier can be written without any trusted bad text: what it loses on
unlabelled texts taken as bad, less what it loses on good texts taken as bad.
That difference cannot be negative for a true risk, so training steps back
where it becomes so.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import fold, hash_sample, map_texts

#: Most trusted and most unlabelled texts that a model is fitted on.
MAX_POSITIVE = 6000
MAX_UNLABELLED = 12000

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, SYMBOLS = b"0123456789", b"#*$%&|<>{}[]\\^~_=+@"
MARKS, STOPS, OTHER = b"!?", b".,;:", bytes(range(128, 256))
FEATURES = 14


def features(text: bytes) -> list[float]:
    """What a text looks like, whatever it says: sizes, shares of kinds of
    characters, and repetition of words and lines."""
    n = len(text)
    words, rows = text.split(), text.split(b"\n")
    share = lambda chars: (n - len(text.translate(None, chars))) / max(n, 1)
    w = max(len(words), 1)
    upper, other = share(UPPER), share(OTHER)
    return [np.log1p(n), np.log1p(len(words)), n / w if words else 0.0,
            upper / max(upper + share(LOWER), 1e-9), other, share(DIGITS), share(SYMBOLS), share(MARKS), share(STOPS),
            len(set(words)) / w ** 0.8, sum(map(eq, words, words[1:])) / w, sum(map(eq, words, words[2:])) / w,
            1 - len(set(rows)) / len(rows), len(rows) / w]


class RiskModel:
    """A small network, trained on the non-negative unbiased risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16,
                 steps: int = 600, rate: float = 0.02, seed: int = 7):
        rng = np.random.default_rng(seed)
        both = np.concatenate([positive, unlabelled])
        self.middle, self.scale = both.mean(0), both.std(0) + 1e-6
        xs = [self._standard(positive), self._standard(unlabelled)]
        self.weights = [rng.normal(0, both.shape[1] ** -0.5, (both.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for t in range(1, steps + 1):
            (hp, fp), (hu, fu) = map(self._forward, xs)
            sp, su = _sigmoid(fp), _sigmoid(fu)
            # Logistic losses: log(1 + exp(f)) as bad, log(1 + exp(-f)) as good.
            as_bad = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
            if as_bad >= 0:
                gp, gu = prior * (sp - 1) - prior * sp, su
            else:  # the estimate has gone below zero: undo it rather than fit it
                gp, gu = prior * sp, -su
            grads = [a + b + 1e-4 * w for a, b, w in zip(
                self._backward(xs[0], hp, gp / len(fp)), self._backward(xs[1], hu, gu / len(fu)), self.weights)]
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - rate * (first[i] / (1 - 0.9 ** t)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** t)) + 1e-8)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(x @ self.weights[0] + self.weights[1])
        return h, h @ self.weights[2] + self.weights[3][0]

    def _backward(self, x: np.ndarray, h: np.ndarray, g: np.ndarray) -> list[np.ndarray]:
        inner = np.outer(g, self.weights[2]) * (1 - h * h)
        return [x.T @ inner, inner.sum(0), h.T @ g, np.array([g.sum()])]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(self._standard(x))[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _feature_rows(docs: DataFrame) -> np.ndarray:
    found = map_texts(docs.select("text"), lambda: lambda t: (features(t),), pa.schema([("x", pa.list_(pa.float64()))]))
    return np.array([r["x"] for r in found.collect()], float).reshape(-1, FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_positive: int = MAX_POSITIVE,
                max_unlabelled: int = MAX_UNLABELLED) -> RiskModel | None:
    """A model fitted on texts of ``docs`` whose ``labels`` (``doc_id``,
    ``quality``) are 1, against unlabelled texts of ``docs``.

    Both sides are bounded samples, chosen by hash.  Without ``prior``, the
    share of good texts is estimated from the reviewed rows.  An id that is
    labelled both ways counts as not good.  Without any good text there is no
    model."""
    judged = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if prior is None:
        prior = judged.agg(F.avg("quality")).first()[0]
    trusted = hash_sample(judged.where("quality = 1"), F.col("doc_id"), max_positive).select("doc_id")
    positive = _feature_rows(docs.join(F.broadcast(trusted), "doc_id"))
    unlabelled = _feature_rows(hash_sample(docs, F.col("doc_id"), max_unlabelled))
    if not len(positive) or not len(unlabelled):
        return None
    return RiskModel(positive, unlabelled, min(max(prior, 0.02), 0.98))


def score_quality(docs: DataFrame, model: RiskModel | None) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``: how likely the text is a
    good one.  Only the text counts.  Null and empty texts are scored by the
    same model; without a model every score is 0.5.  Repeated rows are scored
    each, an empty table gives an empty table, and a column ``score`` of ``docs``
    is replaced."""
    def setup():
        return lambda text: (float(model.score(np.array([features(text)]))[0]) if model else 0.5,)

    return map_texts(docs, setup, pa.schema([("score", pa.float64())]))


def quality_scores(spark, tables: str) -> DataFrame:
    """Quality of every document.  A third of the documents is held out: no
    label or text of theirs is used for training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    trained = fold(F.col("doc_id"), 3) != 1
    model = fit_quality(docs.where(trained), spark.read.parquet(f"{tables}/labels.parquet").where(trained))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (~trained).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
