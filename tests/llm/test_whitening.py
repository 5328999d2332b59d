"""Whitened vectors against a dense solver, on vectors with and without gaps between eigenvalues."""

import numpy as np
import pytest

from souk.llm.whitening import negative_pivots, slice_eigenvectors, spectrum_slices, whiten, whitened_embeddings

SCHEMA = "vec_id long, vector array<float>, component string"


def brute_force(rows, wanted):
    x = np.array([[int(np.floor(64.0 * np.float32(c))) + 1_000_000 for c in v] for v in rows])
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    deviation = [sum(int(d) ** 2 for d in row) for row in n * x - sums]
    return deviation, centred @ vectors / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def check(result, ids, vectors, wanted):
    deviation, white, explained = brute_force(vectors, wanted)
    got = {(r.vec_id, r.component): r for r in result.collect()}
    assert len(got) == len(ids) * white.shape[1]
    mine = np.array([[got[i, c + 1].whitened for c in range(white.shape[1])] for i in ids])
    assert np.allclose(mine * np.sign((mine * white).sum(0)), white, atol=1e-7)
    assert [got[i, 1].deviation for i in ids] == deviation
    assert np.allclose([got[ids[0], c + 1].explained for c in range(white.shape[1])], explained, rtol=1e-9)
    assert {r.n for r in got.values()} == {len(ids)}
    assert max(r.identity_error for r in got.values()) < 1e-9


def test_matches_a_dense_solver_and_leaves_out_odd_vectors(spark):
    draw = np.random.default_rng(3)
    good = (draw.standard_normal((300, 24)) * np.linspace(0.2, 3, 24) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 23, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [3e38] * 24]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    check(whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 10), list(range(300)), good, 10)


def test_registered_table(spark, tmp_path, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").collect()
    check(whitened_embeddings(spark, small), [r.vec_id for r in rows], [r.embedding for r in rows], 32)


def test_vectors_without_spread(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whiten(frame([])).count() == 0
    assert whiten(frame([(1, None, "")])).count() == 0
    assert whiten(frame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")])).count() == 0
    line = whiten(frame([(k, [float(k), 2.0 * k, 7.0], "") for k in range(5)] * 2)).collect()
    assert len(line) == 10 and {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 60),
    np.r_[np.full(40, 5.0), np.linspace(0, 1, 20)],
    np.r_[100.0, 1 + 1e-9 * np.arange(50)],
    10.0 ** -np.arange(16),
])
def test_every_eigenvalue_is_found_once(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    for cut in (0.3, 1.31, 4.9, 200.0):
        assert negative_pivots(matrix - cut * np.eye(size)) == (values < cut).sum()
    slices = spectrum_slices(matrix, 12)
    found = np.sort(np.concatenate([slice_eigenvectors(matrix, part)[0] for part in slices]))[::-1]
    want = np.sort(values)[::-1][: len(found)]
    assert len(found) >= min(12, (values > 1e-11 * values.max()).sum()) and np.allclose(found, want, atol=1e-12 * values.max())
