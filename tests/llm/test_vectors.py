"""Vector codes and whitening against plain NumPy versions, on small rows with odd ones among them."""

import numpy as np
import pytest

from spark_tabular.llm.vector_codes import compress_vectors, hilbert_order, shortlists
from spark_tabular.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label string, entry int, block int"  # the last two only clash with names used inside


def made_up_vectors(n=900, width=8):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(n, width)) * np.linspace(1, 0.1, width) + rng.integers(0, 3, (n, 1))).astype(np.float32)
    x[100:130] = x[99]  # repeated vectors
    rows = [(2 * i, [float(v) for v in x[i]], [None, "a", "b"][i % 3], 1, 1) for i in range(n)]
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [None] * width, [nan] + [0.0] * (width - 1), [infinite] * width, [0.0] * (width - 1), [-infinite] + [0.0] * (width - 1)]
    rows += [(i, v, "a", 1, 1) for i, v in enumerate(odd)] + [rows[4], (10, rows[50][1], "b", 1, 1), (None, rows[3][1], None, 1, 1)]
    kept = [r for r in rows if r[1] and len(r[1]) == width and all(v is not None and np.isfinite(v) for v in r[1])]
    return rows, kept


def plain_codes(kept, parts, entries, rounds):
    kept = sorted(kept, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    x = np.floor(np.array([r[1] for r in kept]) * 256).astype(int).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        nearest = distances.argmin(2)
        if last:
            return sorted((str(r[0]), r[2] or "", bytes(c.tolist()), int(e)) for r, c, e in zip(kept, nearest, distances.min(2).sum(1), strict=True)), books
        for p in range(parts):
            for e in set(nearest[:, p]):
                members = x[nearest[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)


@pytest.mark.parametrize("block", [256, 16])
def test_codes_match_brute_force(spark, block):
    rows, kept = made_up_vectors()
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=20, rounds=2, block=block)
    expected, expected_books = plain_codes(kept, 4, 20, 2)
    assert (books == expected_books).all()
    assert sorted((str(r.vec_id), r.label or "", bytes(r.code), r.error) for r in codes.collect()) == expected


def test_hilbert_order_steps_to_neighbours():
    for dims, side in ((2, 16), (3, 4), (4, 4)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * dims, indexing="ij"), -1).reshape(-1, dims)
        ordered = grid[np.random.default_rng(1).permutation(len(grid))]
        ordered = ordered[hilbert_order(ordered)]
        assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(6)
    points = rng.integers(-40, 41, (300, 1, 2)) + rng.integers(-3, 4, (300, 5, 2))
    entries = rng.integers(-50, 51, (15, 2))
    listed = shortlists(points.min(1), points.max(1), entries)
    distances = ((points[:, :, None] - entries) ** 2).sum(3)
    nearest = (distances == distances.min(2, keepdims=True)).any(1)
    assert not (nearest & ~listed).any() and listed.mean() < 0.7


def test_whitened_components_match_numpy(spark):
    rows, kept = made_up_vectors()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=5)
    x = np.floor(np.array([r[1] for r in kept]) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:5]
    expected = (x - sums / n) @ directions[:, order] / np.sqrt(values[order])
    by_row = sorted(zip(((n * x - sums) ** 2).sum(1).tolist(), [str(r[0]) for r in kept], expected.tolist(), strict=True))
    got = sorted((int(r.deviation), str(r.vec_id), r.whitened) for r in found.rows.collect())
    assert found.n == n and [g[:2] for g in got] == [e[:2] for e in by_row]
    a, b = np.array([g[2] for g in got]), np.array([e[2] for e in by_row])
    assert np.allclose(a * np.sign((a * b).sum(0)), b, atol=1e-9)
    assert np.allclose(found.explained, values[order] / values.sum(), rtol=1e-9) and found.identity_error < 1e-9


def test_vectors_that_span_few_dimensions(spark):
    line = [(i, [0.5 * i, 1.0, -0.25 * i], "a", 1, 1) for i in range(20)]
    found = whiten(spark.createDataFrame(line, SCHEMA))
    assert len(found.explained) == 1 and found.explained[0] == pytest.approx(1.0)
    equal = whiten(spark.createDataFrame([(i, [1.0, 2.0], "a", 1, 1) for i in range(4)], SCHEMA))
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in equal.rows.orderBy("vec_id").collect()] == [(i, 0, []) for i in range(4)]


def test_no_vectors(spark):
    for rows in ([], [(1, None, "a", 1, 1), (2, [], None, 1, 1)]):
        table = spark.createDataFrame(rows, SCHEMA)
        codes, books = compress_vectors(table)
        assert codes.collect() == [] and books.size == 0 and whiten(table) is None
