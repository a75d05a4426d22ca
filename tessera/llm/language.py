"""The languages of a document as a mixture, by expectation maximisation.

Letter trigrams have a likelihood in each language. A document is read in short
windows; each window is in one language, and the shares of the languages are
those that make the windows likeliest. A language stays in the set only if it
makes them likelier by more than its share's penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import signs_of, slices

SAMPLE = 20_000  # documents that trigrams are learned from, at most
BUCKETS = 1 << 15  # trigram hashes, so that a language's model has a fixed size
WINDOW = 30  # trigrams
ROUNDS = 12
UNKNOWN = "und"


class TrigramReader:
    """Reads texts as hashed trigrams of lower-case letters, with one gap between words."""

    def __init__(self) -> None:
        self.letters, self.plain = signs_of("LM"), signs_of("L")

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each trigram that has a letter: the index of its text, and its bucket.

        Marks belong to the letters before them, so a text of marks alone has no trigram.
        """
        texts = [f" {t.lower()} " for t in texts]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        letter = self.letters[codes] & (np.bincount(owner, self.plain[codes], len(texts)) > 0)[owner]
        keep = letter | np.append(letter[1:], False)  # of a gap, the last sign
        codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint64), owner[keep]
        # Beyond its end a text has gaps, not the letters of the next one.
        second, third = (np.where(np.append(owner[i:], [-1] * i)[: len(owner)] == owner, np.append(codes[i:], [32] * i)[: len(owner)], 32).astype(np.uint64) for i in (1, 2))
        grams = codes * np.uint64(0x9E3779B97F4A7C15) ^ second * np.uint64(0xC2B2AE3D27D4EB4F) ^ third * np.uint64(0x165667B19E3779F9)
        return owner, ((grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(49)).astype(np.int64)


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` (doc_id, text, lang), and each one's logarithmic trigram likelihoods.

    About SAMPLE documents at most, chosen by a hash of the text, are read.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    total = known.count()
    if total > SAMPLE:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * SAMPLE / total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sums = TrigramReader(), {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for part in slices(texts):
                owner, gram = reader.read(texts[part])
                for lang in set(langs[part]):
                    own = np.bincount(gram[(langs[part] == lang)[owner]], minlength=BUCKETS)
                    sums[lang] = sums.get(lang, 0) + own
        for lang, own in sums.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(own[some])], ["lang", "gram", "n"])

    rows = (known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).orderBy("lang").collect())
    counts = np.full((len(rows), BUCKETS), 0.5)
    for own, row in zip(counts, rows, strict=True):
        gram, n = zip(*row.grams, strict=True)
        own[list(gram)] += n
    return [r.lang for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def shares(owner: np.ndarray, likelihood: np.ndarray, documents: int) -> np.ndarray:
    """Each document's language shares, given its windows' logarithmic likelihoods.

    ``owner`` has each window's document. The set of languages starts full; the
    one with the least share goes as long as that costs less than the penalty.
    """
    languages = likelihood.shape[1]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    some = owner[starts]
    windows = np.diff(starts, append=len(owner))
    place = np.repeat(np.arange(len(some)), windows)
    top = likelihood.max(axis=1, keepdims=True)
    odds = np.exp(likelihood - top)

    def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(ROUNDS):
            part = share[place] * odds + 1e-300
            share = np.add.reduceat(part / part.sum(axis=1, keepdims=True), starts) * (share > 0)
            share /= share.sum(axis=1, keepdims=True)
        return share, np.add.reduceat(np.log((share[place] * odds).sum(axis=1) + 1e-300), starts)

    share, fits = fit(np.full((len(some), languages), 1 / languages))
    penalty = 1 + np.log(windows) / 2
    for _ in range(languages - 1):
        rows = np.arange(len(some))
        least = np.where(share > 0, share, np.inf).argmin(axis=1)
        fewer = share.copy()
        fewer[rows, least] = 0
        last = fewer.sum(axis=1) == 0
        fewer[last] = share[last]
        fewer, worse = fit(fewer / fewer.sum(axis=1, keepdims=True))
        better = ~last & (fits - worse < penalty)
        share[better], fits[better] = fewer[better], worse[better]
    out = np.zeros((documents, languages))
    out[some] = share
    return out


def with_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score, languages) for each row of ``docs``, from its whole text.

    ``lang_pred`` has the largest share, ``score`` is that share, and
    ``languages`` maps all languages found to their shares. Null texts and texts
    without letters are ``und`` with score 0. Of equal shares the language that
    comes first in the alphabet counts. Ids may be null or repeated.
    """
    docs, (names, table) = docs.select("doc_id", "text"), model
    sent = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TrigramReader()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = np.zeros((len(texts), max(len(names), 1)))
            for part in slices(texts):
                owner, gram = reader.read(texts[part])
                if len(owner) and names:
                    first = np.searchsorted(owner, owner)
                    starts = np.flatnonzero((np.arange(len(owner)) - first) % WINDOW == 0)
                    found[part] = shares(owner[starts], np.add.reduceat(sent.value[gram], starts), len(texts[part]))
            best, score = found.argmax(axis=1), found.max(axis=1)
            mixed = [[(names[k], float(row[k])) for k in np.flatnonzero(row)] for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[k] if s else UNKNOWN for k, s in zip(best, score, strict=True)], pa.string()),
                 pa.array(score), pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string, double>")
