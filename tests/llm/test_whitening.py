"""Whitened vectors against numpy's eigenvectors, and the exact steps against
values worked out another way."""

import numpy as np
import pytest

from clickweave.llm import whitening as W
from support import data_dir


def test_polynomial_and_roots_of_a_known_matrix(spark):
    # Eigenvalues 7, 5, 5, 2 and 0, turned by a whole matrix with whole inverse.
    turn = np.array([[1, 2, 0, 1, 3], [0, 1, 4, 2, 0], [0, 0, 1, 5, 1], [0, 0, 0, 1, 2], [0, 0, 0, 0, 1]])
    back = np.rint(np.linalg.inv(turn)).astype(int)
    matrix = (turn @ np.diag([7, 5, 5, 2, 0]) @ back).astype(object)
    polynomial = W.characteristic_polynomial(spark, matrix)
    assert polynomial == [round(c) for c in np.poly([7, 5, 5, 2, 0])[::-1]]
    one = 1 << W.ROOT_BITS
    assert [(round(root / one, 9), times) for root, times in W.largest_roots(polynomial, 9)] == [(7, 1), (5, 2), (2, 1)]
    assert W.largest_roots(polynomial, 2)[0][1] + W.largest_roots(polynomial, 2)[1][1] == 3


def test_primes():
    stream = W.primes_below(100)
    assert [next(stream) for _ in range(5)] == [97, 89, 83, 79, 73]


def _whitened(df):
    rows = df.collect()
    return [r.vec_id for r in rows], np.array([r.whitened for r in rows]), rows


@pytest.mark.parametrize("spread", [1, 10**7], ids=["small", "wide"])
def test_components_equal_those_of_numpy(spark, spread):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50 * spread).astype(np.int64) + 10**9
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, vector array<long>").repartition(5)
    ids, got, rows = _whitened(W.whiten(df, count=4))
    x = x[ids]
    centred = (x - x.mean(0)).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    assert np.allclose(rows[0].explained, values[::-1][:4] / values.sum())
    assert rows[0].identity_error < 1e-12 and rows[0].n == 300
    exact = x.astype(object) * 300 - x.astype(object).sum(0)
    assert [int(r.deviation) for r in rows] == (exact ** 2).sum(1).tolist()


def test_equal_variances_share_a_root_and_stay_apart(spark):
    # The corners of a square: both components have the same variance.
    df = spark.createDataFrame([(i, [a, b]) for i, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])],
                               "vec_id long, vector array<long>")
    _, got, rows = _whitened(W.whiten(df))
    assert np.allclose(got.T @ got / 4, np.eye(2)) and rows[0].explained == [0.5, 0.5]


def test_odd_rows(spark):
    # made-up vectors: missing, with missing entries, of another length, huge, repeated; and a column named like a result
    schema = "vec_id long, vector array<long>, whitened string"
    rows = [(1, [1, 2, 5], "a"), (1, [1, 2, 5], "a"), (2, None, "a"), (3, [1, None, 3], None), (4, [1, 2], "a"), (5, [], "a"),
            (6, [1 << 41, 0, 0], "a"), (None, [3, 2, 4], "a")]
    ids, got, found = _whitened(W.whiten(spark.createDataFrame(rows, schema)))
    assert sorted(map(str, ids)) == ["1", "1", "None"] and got.shape == (3, 1) and found[0].n == 3
    same = W.whiten(spark.createDataFrame(rows[:2], schema)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(2, 0, [])] * 2
    assert W.whiten(spark.createDataFrame([], schema)).collect() == []


def test_every_embedding_is_returned(spark):
    base = data_dir("sf0.001")
    found = W.whitened_embeddings(spark, base)
    rows = spark.read.parquet(f"{base}/embeddings.parquet").count()
    got = found.toPandas()
    assert len(got) == 32 * rows and got.identity_error.max() < 1e-4
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(table.T, bias=True) - np.eye(32)).max() < 1e-9
