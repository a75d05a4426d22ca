"""Vector codes against a plain loop over all vectors, in Python's own integers."""

from __future__ import annotations

import math
import random

import pytest

from tessera.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, label int, row long, position int, code string"


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, 2, "own") for row in rows], SCHEMA)


def plain_codes(rows, rounds: int = 6):
    """{vec_id: (code, error)} and the codebooks."""
    width = len(rows[0][1]) // 8
    parts = {i: [[math.floor(4096 * x) for x in vector[p * width : (p + 1) * width]] for p in range(8)] for i, vector, _ in rows}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(8):
            members = {}
            for own in parts.values():
                members.setdefault(nearest(p, own[p])[1], []).append(own[p])
            for e, found in members.items():
                books[p][e] = [sum(column) // len(found) for column in zip(*found, strict=True)]
    codes = {i: [nearest(p, own[p]) for p in range(8)] for i, own in parts.items()}
    return {i: ([e for _, e in found], sum(d for d, _ in found)) for i, found in codes.items()}, books


def vectors(n: int):
    """Vectors around three points, a third of them equal, so that ties occur and one entry owns most parts."""
    draw = random.Random(3)
    return [(i, [0.25] * 16 if i % 3 == 0 else [draw.choice([-0.5, 0.0, 1.5]) + draw.randint(-9, 9) / 64 for _ in range(16)], i % 4 or None)
            for i in range(n)]


def test_codes_equal_those_of_a_plain_loop(spark):
    rows = vectors(150)
    odd = [(500, None, 1), (501, [float("nan")] * 16, 1), (502, [None] * 16, 1), (503, [float("-inf")] + [0.0] * 15, 1)]
    codes, books = compress(table(spark, rows + odd))
    expected, entries = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == entries
    assert {r.vec_id: r.label for r in codes.collect()} == {i: label for i, _, label in rows}


def test_repeated_rows_and_few_vectors(spark):
    codes, books = compress(table(spark, vectors(2) + vectors(2) + [(None, [0.0] * 16, None)]))
    assert books.shape == (8, 5, 2)
    assert sorted((r.vec_id, r.error) for r in codes.collect() if r.vec_id is not None) == [(0, 0), (0, 0), (1, 0), (1, 0)]


def test_no_usable_vector(spark):
    codes, books = compress(table(spark, [(1, None, 1)]))
    assert codes.count() == 0 and books.size == 0 and codes.columns == ["vec_id", "label", "code", "error"]


def test_vectors_that_do_not_fit(spark):
    with pytest.raises(ValueError, match="equally many"):
        compress(table(spark, [(1, [0.0] * 16, 1), (2, [0.0] * 8, 1)]))
    with pytest.raises(ValueError, match="too large"):
        compress(table(spark, [(1, [1e30] * 16, 1)]))
