"""Vector codes against k-means by plain comparison with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from gapatlas.llm.vector_codes import Balls, compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, code string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        far = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p, k in np.ndindex(books.shape[:2]) if left else ():
            if (codes[:, p] == k).any():
                books[p, k] = points[codes[:, p] == k, p].sum(axis=0) // (codes[:, p] == k).sum()
    return codes, far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_codes_equal_plain_k_means(spark, spread):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(20, 12))[draw.integers(0, 20, 900)] * 0.2 + draw.normal(size=(900, 12)) * spread).astype(np.float32)
    vectors[40:60] = vectors[0]  # repeated vectors, so entries start equal
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    got, books = compress_vectors(rows, ["vec_id"], parts=3, entries=50, rounds=4)
    got = sorted(got.select("row.vec_id", "code", "error").collect())
    codes, errors, want = plain_codes(vectors, 3, 50, 4)
    assert (books == want).all()
    assert [r.code for r in got] == codes.tolist() and [r.error for r in got] == errors.tolist()


def test_balls_leave_no_nearer_entry_out():
    draw = np.random.default_rng(8)
    points, entries = draw.integers(-30, 30, (2000, 3)), draw.integers(-30, 30, (70, 3))
    entries[7] = entries[60]
    want = ((points[:, None] - entries) ** 2).sum(axis=2)
    own, far = Balls(entries).reassign(points, draw.integers(0, 70, 2000))
    assert (own == want.argmin(axis=1)).all() and (far == want.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5, 1.0], "a"), (1, [0.5, -0.5, 1.0], "a"), (None, [0.0, 0.0, 0.0], "b"), (2, None, "c"), (3, [], "d"),
            (4, [1.0, None, 2.0], "e"), (5, [nan, 1.0, 1.0], "f"), (6, [inf, 1.0, 1.0], "g"), (7, [1.0, 2.0], None), (8, [3e38, 0.0, 0.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got, books = compress_vectors(vectors, ["vec_id", "code"], parts=2, entries=8)
    assert sorted((r.row.vec_id or 0, r.row.code or "", r.error) for r in got.collect()) == [
        (0, "b", 0), (1, "a", 0), (1, "a", 0), (8, "", 0)]
    assert books.shape == (2, 4, 2) and books[0, 0].tolist() == [512, -512] and books[1, 0].tolist() == [1024, 0]
    got, books = compress_vectors(vectors.limit(0), ["vec_id"])
    assert got.columns == ["row", "code", "error"] and got.count() == 0 and books.size == 0
