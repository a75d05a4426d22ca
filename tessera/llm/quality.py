"""Text quality learned from preferences between documents (Bradley-Terry).

Every pair of a good and a bad labelled document says that the first is
preferred. The chance of that is the logistic function of the difference of
their scores, and a score is linear in a text's form: its letters, marks,
repetitions and word lengths. A quantile of the sample's scores divides good
from bad.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import labelled_sample
from tessera.llm.regression import fit_logistic, sigmoid
from tessera.llm.text_arrays import WordReader, categories, slices

SAMPLE = 20_000  # labelled documents that the model is fitted on, at most
PARTNERS = 20  # preference pairs of each document of the rarer kind
ACCEPT = 0.7  # the score from which a document counts as good
SENTENCE_MARKS = ".,;:'\"?!-()"
KINDS = 7  # other signs, capitals, other letters, digits, white space, sentence marks, other marks


@functools.cache
def sign_kinds() -> np.ndarray:
    """Which of the KINDS each code point is."""
    group = categories().astype("S1")
    kinds = np.select([categories() == b"Lu", np.isin(group, [b"L", b"M"]), group == b"N", np.isin(group, [b"P", b"S"])],
                      [1, 2, 3, 6], 0).astype(np.uint8)
    kinds[[c for c in range(len(kinds)) if chr(c).isspace()]] = 4
    kinds[[ord(c) for c in SENTENCE_MARKS]] = 5
    return kinds


class FormReader:
    """Describes the form of texts by numbers that do not depend on their language."""

    def __init__(self) -> None:
        self.reader = WordReader()
        self.kinds = sign_kinds()

    def read(self, texts: list[str]) -> np.ndarray:
        """One row of features for each text; a text without words has zeros."""
        return np.concatenate([np.zeros((0, 13)), *(self._read(texts[part]) for part in slices(texts))])

    def _read(self, texts: list[str]) -> np.ndarray:
        n = len(texts)
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(n), [len(t) for t in texts])
        other, capital, small, digit, _, mark, odd = np.bincount(owner * KINDS + self.kinds[codes], minlength=n * KINDS).reshape(n, KINDS).T
        doc, word = self.reader.words(texts)
        words = np.bincount(doc, minlength=n)
        some = np.maximum(words, 1)
        letters = np.maximum(capital + small, 1)
        distinct = np.bincount(self.once(doc, word), minlength=n)
        again = np.bincount(doc[1:][(word[1:] == word[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
        of, shingle = self.reader.shingles(texts)
        runs = np.bincount(self.once(of, shingle), minlength=n) / np.maximum(np.bincount(of, minlength=n), 1)
        lines = np.array([t.count("\n") for t in texts])
        length = letters / some
        rows = np.stack([
            capital / letters, np.log1p(10 * capital / letters), np.log1p(mark / some), np.log1p(10 * odd / some),
            np.log1p(10 * digit / some), np.log1p(10 * other / some), again / some, runs, np.log1p(words),
            np.log(np.maximum(distinct, 1)) / np.log(some + 1), np.log1p(length), np.log1p(length) ** 2, lines / some], axis=1)
        return rows * (words > 0)[:, None]

    @staticmethod
    def once(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The owners of distinct values, one entry for each value that an owner has."""
        packed = np.unique(owner.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32))
        return (packed >> np.uint64(32)).astype(np.int64)


def fit_preferences(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Centre, scale and weights of the score, and the raw score that divides good from bad.

    Without both kinds of documents nothing can be preferred: all weights are 0,
    and every document scores just enough.
    """
    centre, scale = (rows.mean(axis=0), rows.std(axis=0) + 1e-6) if len(rows) else (np.zeros(13), np.ones(13))
    if good.all() or not good.any():
        return centre, scale, np.zeros(len(centre)), 0.0
    rows = standard(rows, centre, scale)
    random = np.random.default_rng(3)
    sides = [np.flatnonzero(good), np.flatnonzero(~good)]
    rare = min(sides, key=len)
    first, second = (np.repeat(s, PARTNERS) if s is rare else random.choice(s, len(rare) * PARTNERS) for s in sides)
    differences = rows[first] - rows[second]
    weights = fit_logistic(differences, np.ones(len(differences)), ridge=PARTNERS)
    scores = rows @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 201))
    mistakes = [(good & (scores < c)).sum() + (~good & (scores >= c)).sum() for c in cuts]
    return centre, scale, weights, float(np.mean(cuts[np.flatnonzero(mistakes == np.min(mistakes))]))


def standard(rows: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((rows - centre) / scale, -5, 5)


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Fit the score on at most about SAMPLE of the documents that ``labels`` (doc_id, quality) covers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FormReader()
        for batch in batches:
            rows = reader.read(batch.column("text").to_pylist()).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "form"])

    sample = labelled_sample(docs, labels, "quality", SAMPLE).mapInArrow(read, "label int, form array<double>").collect()
    sample.sort()
    return fit_preferences(np.array([r.form for r in sample]).reshape(-1, 13), np.array([r.label > 0 for r in sample], bool))


def with_quality(docs: DataFrame, model: tuple, name: str = "score") -> DataFrame:
    """(doc_id, ``name``) for each row of ``docs``: its quality from 0 to 1, good from ACCEPT on.

    Null and empty texts have the score of a text without any form. The whole
    text counts, and nothing but the text. Ids may be null or repeated.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FormReader()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(reader, batch.column("text"), model))], ["doc_id", name])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {name} double")


def scores(reader: FormReader, texts: pa.Array, model: tuple) -> np.ndarray:
    centre, scale, weights, cut = model
    raw = standard(reader.read([t or "" for t in texts.to_pylist()]), centre, scale) @ weights
    return sigmoid(raw - cut + np.log(ACCEPT / (1 - ACCEPT)) + 1e-9)


def good_documents(docs: DataFrame, model: tuple) -> DataFrame:
    """The rows of ``docs`` whose score is at least ACCEPT, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FormReader()
        for batch in batches:
            yield batch.filter(pa.array(scores(reader, batch.column("text"), model) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)
