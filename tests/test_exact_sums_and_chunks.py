"""Totals that are the same to the last bit, and payloads stored as shared chunks."""

from __future__ import annotations

import math
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest

from tessera.operators import exact_sums
from tessera.plans import chunk_store

from builders import encode, listing, payloads, random_catalog

BIG, TINY = 1.7976931348623157e308, 5e-324


@pytest.mark.parametrize("values", [
    [], [0.1] * 10, [-0.0, -0.0], [1.0, 2.0**-53], [1.0, 2.0**-53, TINY], [BIG, BIG, -BIG], [BIG, BIG], [-BIG, -BIG], [TINY, TINY, -TINY], [1e16, 1.0, -1e16]])
def test_sums_are_rounded_once(values):
    draw = random.Random(1)
    for _ in range(5):
        draw.shuffle(values)
        got = exact_sums.rounded(exact_sums.exact_sum(np.array(values, float)))
        try:
            expected = float(sum(map(Fraction, values), Fraction(0)))
        except OverflowError:
            expected = math.copysign(math.inf, values[0])
        assert got == expected and math.copysign(1, got) == math.copysign(1, expected)


def test_sums_of_random_doubles_equal_exact_fractions():
    draw = np.random.default_rng(1)
    for _ in range(200):
        values = draw.normal(size=50) * 10.0 ** draw.integers(-300, 300, 50)
        assert exact_sums.rounded(exact_sums.exact_sum(values)) == float(sum(map(Fraction, values.tolist())))


def roads(spark, lengths_of_tiles):
    tiles = listing(spark, [("roads", str(i), 0, f"h{i}", False) for i in range(len(lengths_of_tiles))])
    return tiles, payloads(spark, [(f"h{i}", encode([(1, x, 1) for x in own])) for i, own in enumerate(lengths_of_tiles)] * 2)


def test_total_has_the_same_bits_in_any_order(spark):
    draw = random.Random(4)
    lengths = [[draw.uniform(0, 10 ** draw.randint(0, 9)) for _ in range(30)] for _ in range(60)]
    for parts in (1, 7):
        tiles, blobs = roads(spark, lengths)
        row = exact_sums.reproducible_layer_total(tiles.repartition(parts), blobs.repartition(parts), "roads", 0).first()
        assert tuple(row) == (1800, math.fsum(x for own in lengths for x in own))


@pytest.mark.parametrize("lengths, total", [([[]], 0.0), ([], 0.0), ([[math.inf, 1.0], [2.0]], math.inf), ([[math.inf], [-math.inf]], math.nan), ([[math.nan]], math.nan)])
def test_total_of_special_lengths(spark, lengths, total):
    got = exact_sums.reproducible_layer_total(*roads(spark, lengths), "roads", 0).first().total
    assert got == total or math.isnan(got) and math.isnan(total)


def test_total_fails_on_a_missing_blob(spark):
    tiles, blobs = roads(spark, [[1.0], [2.0]])
    with pytest.raises(Exception, match="tile 1: missing"):
        exact_sums.reproducible_layer_total(tiles, blobs.where("data_handle = 'h0'"), "roads", 0).count()


def plain_chunks(data: bytes) -> list[bytes]:
    ends = [i for i in range(16, len(data) + 1) if zlib.crc32(data[i - 16 : i]) % 64 == 0]
    return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)], strict=True) if a < b]


@pytest.mark.parametrize("size", [0, 1, 15, 16, 17, 5000])
def test_chunks_equal_a_plain_search(size):
    data = random.Random(size).randbytes(size)
    found = chunk_store.chunks(data, chunk_store.window_tables())
    assert found == plain_chunks(data) and b"".join(found) == data


def test_savings_per_version_and_rebuilt_blobs(spark, tmp_path, monkeypatch):
    rows, blobs = random_catalog(3)
    base = random.Random(9).randbytes(3000)
    blobs = dict(blobs) | {r[3]: base[: 2000 + 100 * r[2]] + r[3].encode() for r in rows[:20] if r[3]}
    refs = {("roads", r[2], r[3]) for r in rows if r[3]} | {("more", 1, h) for h in list(blobs)[:3]}
    expected, seen = {}, {"roads": set(), "more": set()}
    for layer, version in sorted({r[:2] for r in refs if r[2] in blobs}):
        own = [blobs[h] for l, v, h in refs if (l, v) == (layer, version) and h in blobs]
        new = {c for b in own for c in plain_chunks(b)} - seen[layer]
        seen[layer] |= new
        expected[layer, version] = (len(own), sum(map(len, own)), len(new), sum(map(len, new)))
    frame = spark.createDataFrame(sorted(refs), "layer string, version long, data_handle string")
    chunk_store.write_chunk_store(frame, payloads(spark, list(blobs.items()) * 2), str(tmp_path / "store"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in chunk_store.chunk_savings(frame, str(tmp_path / "store")).collect()} == expected
    monkeypatch.setattr(chunk_store, "cut_blobs", lambda b, cut=chunk_store.cut_blobs: cut(b).where("seq <> 1"))
    with pytest.raises(RuntimeError, match="cannot be rebuilt"):
        chunk_store.write_chunk_store(frame, payloads(spark, list(blobs.items())), str(tmp_path / "broken"))
