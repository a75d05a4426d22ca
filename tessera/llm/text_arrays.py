"""Words and word shingles of many texts at once, as numpy arrays of hashes."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def slices(texts: list[str], chars: int = 300_000) -> Iterator[slice]:
    """Runs of texts of about ``chars`` characters; a longer text has its own run."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``most`` bytes of ``text``, so that few texts are Python strings at once."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        runs = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(runs, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(runs)], strict=False):
            yield batch.slice(start, end - start)


@functools.cache
def categories() -> np.ndarray:
    """The Unicode category (``Lu``, ``Nd``, ...) of each code point.

    A Python worker builds this table once and keeps it for all of its tasks.
    """
    return np.array([unicodedata.category(chr(c)).encode() for c in range(0x110000)], "S2")


@functools.cache
def signs_of(groups: str) -> np.ndarray:
    """Whether each code point is in one of ``groups``: L for letters, M for marks, N for digits."""
    return np.isin(categories().astype("S1"), [g.encode() for g in groups])


class WordReader:
    """Reads texts as words: runs of letters, marks and digits, in lower case."""

    def __init__(self) -> None:
        self.letters = signs_of("LMN")
        self._grow(1 << 19)

    def _grow(self, size: int) -> None:
        self.powers = np.multiply.accumulate(np.full(size, BASE, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(size, pow(BASE, -1, 1 << 64), np.uint64))

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word in order: the index of its text, and its hash."""
        texts = [t.lower() for t in texts]
        codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(codes) > len(self.powers):
            self._grow(len(codes))
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = self.letters[codes]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverse[starts])
        limits = np.cumsum([len(t) + 1 for t in texts])
        return np.searchsorted(limits, starts, "right"), hashes

    def shingles(self, texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Each run of ``width`` words: the index of its text (ascending), and its hash.

        A text of fewer words is one shingle; a text without words has none.
        """
        doc, word = self.words(texts)
        steps = np.multiply.accumulate(np.full(width, STEP, np.uint64))
        n = max(0, len(word) - width + 1)
        total = np.zeros(n, np.uint64)
        for i in range(width):
            total += word[i : n + i] * steps[i]
        whole = doc[:n] == doc[len(doc) - n :]
        owner, found = doc[:n][whole], mix(total[whole])
        count = np.bincount(doc, minlength=len(texts))
        few = np.flatnonzero((count > 0) & (count < width))
        if len(few):
            first = np.cumsum(count) - count
            short = [int((word[first[d] : first[d] + count[d]] * steps[: count[d]]).sum(dtype=np.uint64)) for d in few]
            at = np.searchsorted(owner, few)
            owner, found = np.insert(owner, at, few), np.insert(found, at, mix(np.array(short, np.uint64)))
        return owner, found
