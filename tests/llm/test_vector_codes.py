"""Vector codes against plain k-means that measures every distance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from costlens.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string"  # the last clashes with a result column


def plain_codes(rows: list[list[float]], entries: int, rounds: int):
    """Rows in order of their ids; a distance between every part and entry in every round."""
    x = np.array([[math.floor(1024 * float(np.float32(v))) for v in row] for row in rows], dtype=object)
    codes, errors, books = [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            squares = ((part[:, None] - book[None]) ** 2).sum(2)
            code = np.array([row.tolist().index(min(row)) for row in squares])
            if step < rounds:
                for e in set(code):
                    held = part[code == e]
                    book[e] = held.sum(0) // len(held)
        codes.append(code)
        errors = errors + squares.min(1)
        books.append(book)
    return np.stack(codes, 1).tolist(), list(errors), books


@pytest.mark.parametrize("spread", [0.02, 0.3, 900.0])
def test_codes_match_plain_k_means(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, spread, (20, 12))
    rows = (centres[rng.integers(0, 20, 700)] + rng.normal(0, spread / 5, (700, 12))).astype(np.float32).tolist()
    rows[50:90] = [rows[3]] * 40  # equal vectors, so entries tie
    table = [(i, row, i % 3, "x") for i, row in enumerate(rows)]
    odd = [(-1, None, 1, "x"), (-2, [float("nan")] * 12, 1, "x"), (-3, [float("inf")] + [0.0] * 11, 1, "x"),
           (-4, [None] + [0.0] * 11, 1, "x"), (-5, [], 1, "x"), (9999, [1.0], 1, "x")]
    found, books = vector_codes.encode(spark.createDataFrame(table + odd, VECTORS).repartition(5), entries=64)
    codes, errors, want = plain_codes(rows, 64, vector_codes.ROUNDS)
    got = {r.row.vec_id: (r.codes, r.error) for r in found.collect()}
    assert got == {i: (codes[i], errors[i]) for i in range(len(rows))}
    assert all((a == b).all() for a, b in zip(books, want))


def test_bounds_spare_distances(monkeypatch):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(1000 * k, 5, (500, 4)) for k in range(8)]).astype(np.int64)
    book, measured = x[::500].copy(), []
    squares = vector_codes._squares
    monkeypatch.setattr(vector_codes, "_squares", lambda a, b: measured.append(len(a)) or squares(a, b))
    state, history = (np.zeros(len(x), int), *(np.zeros((len(x), vector_codes.GROUPS), t) for t in (float, np.int8))), [book]
    for _ in range(3):
        measured.clear()
        codes, _, *bounds = vector_codes.assign(x, *state, history)
        assert (codes == np.repeat(np.arange(8), 500)).all()
        state, book = (codes, *bounds), np.array([x[codes == e].sum(0) // 500 for e in range(8)])
        history.append(book)
    assert sum(measured) < len(x) * 2


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_codes.encode(none)[0].count() == 0
    few = spark.createDataFrame([(None, [0.5] * 5, None, None), (2, [-0.0001] * 5, None, None)], VECTORS)
    found, books = vector_codes.encode(few)
    assert {(r.row.vec_id, tuple(r.codes), r.error) for r in found.collect()} == {(None, (1,) * 4, 0), (2, (0,) * 4, 0)}
    assert [b.tolist() for b in books] == [[[-1, -1], [512, 512]]] + [[[-1], [512]]] * 3
