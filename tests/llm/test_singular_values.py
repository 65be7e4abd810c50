"""The bidiagonal solver against a library decomposition, on random, repeated, missing and strongly graded values."""

import numpy as np
import pytest

from tidemark.llm.whitening import principal_axes

RNG = np.random.default_rng(0)
TURN = np.linalg.qr(RNG.standard_normal((64, 64)))[0]
REPEATED = np.repeat([7.0, 1.0, 0.0], [5, 55, 4])
CASES = {
    "one": RNG.standard_normal((1, 1)), "two": RNG.standard_normal((2, 2)), "random": RNG.standard_normal((64, 64)),
    "zero": np.zeros((8, 8)), "multiple of identity": 3 * np.eye(8), "rotation": TURN,
    "repeated values": TURN @ np.diag(REPEATED) @ TURN.T,
    "few rows": np.vstack([RNG.standard_normal((10, 64)), np.zeros((54, 64))]),
    "graded": np.linalg.qr(RNG.standard_normal((500, 64)) * 10.0 ** np.linspace(0, -9, 64), mode="r"),
    "close pairs": np.linalg.cholesky(np.diag(np.abs(np.arange(-10.0, 11)) + 20) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)).T,
    "equal spread": np.linalg.qr(np.repeat(np.eye(64), 10, axis=0) - 1 / 64, mode="r"),
}


def _compare(matrix):
    squares, axes = principal_axes(matrix)
    expected = np.linalg.svd(matrix)[1]
    size = max(expected[0], 1e-9)
    assert np.abs(np.sqrt(np.maximum(squares, 0)) - expected).max() < 1e-7 * size
    assert np.abs(axes @ axes.T - np.eye(len(axes))).max() < 1e-10
    assert np.abs(axes @ (matrix.T @ matrix) - squares[:, None] * axes).max() < 1e-10 * size ** 2


@pytest.mark.parametrize("name", CASES)
def test_axes_equal_the_library(name):
    _compare(CASES[name])


def test_axes_of_small_integer_matrices():
    for _ in range(300):
        n = int(RNG.integers(1, 12))
        _compare(RNG.integers(-2, 3, (n, n)).astype(float))
