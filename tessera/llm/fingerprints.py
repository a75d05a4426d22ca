"""MinHash fingerprints of documents, and the pairs of documents they bring together.

A document is the set of its five-word shingles. Each of 128 universal hash
functions keeps the least value it gives to any shingle, so two documents agree
in a share of their slots that estimates the Jaccard similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.llm.common import saved
from tessera.llm.text_arrays import WordReader, slices

SLOTS = 128
DIGITS = 4  # hexadecimal digits of a slot
BAND_SLOTS = 4


def signatures(reader: WordReader, texts: list[str], slots: int = SLOTS) -> np.ndarray:
    """The least 16-bit hash values of each text, one row per text; all ones without words."""
    draw = np.random.default_rng(20).integers(1, 1 << 62, (2, slots), dtype=np.uint64)
    factor, offset = draw[0] * np.uint64(2) + np.uint64(1), draw[1]
    out = np.full((len(texts), slots), 0xFFFF, np.uint16)
    for part in slices(texts):
        owner, shingle = reader.shingles(texts[part])
        if not len(owner):
            continue
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        shingle = shingle >> np.uint64(32)
        rows = part.start + owner[starts]
        for k in range(slots):
            least = np.minimum.reduceat((shingle * factor[k] + offset[k]) >> np.uint64(32), starts)
            # The low bits of the least value are evenly spread; its high bits are not.
            out[rows, k] = least & np.uint64(0xFFFF)
    return out


def slots_of(fingerprints: pa.Array) -> np.ndarray:
    """One row of slots for each fingerprint; a null counts as the empty set."""
    digits = "".join(fingerprints.fill_null("f" * SLOTS * DIGITS).to_pylist())
    return np.frombuffer(bytes.fromhex(digits), ">u2").reshape(-1, SLOTS)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with a column ``name``: the fingerprint of column ``text``, in hexadecimal.

    Equal texts have equal fingerprints. Null and empty texts, and texts without
    any word, have the fingerprint of the empty set. A column that already has
    the name is replaced; all other columns and rows stay as they are.

    ``likeness`` names further columns, each with the two columns of fingerprints that
    it compares: the share of slots in which they agree, from 0 to 1.
    """
    docs, likeness = docs.drop(name), likeness or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            prints = [row.tobytes().hex() for row in signatures(reader, texts).astype(">u2")]
            batch = batch.append_column(name, pa.array(prints, pa.string()))
            shares = [pa.array((slots_of(batch.column(a)) == slots_of(batch.column(b))).mean(axis=1)) for a, b in likeness.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *shares], [*batch.schema.names, *likeness])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, StringType()), *(StructField(n, DoubleType()) for n in likeness)]))


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (doc_id, like_id, similarity) of different texts that reach ``threshold``: enough to link groups, not all.

    ``docs`` has doc_id and text. Equal fingerprints form one class, for which its
    least doc_id stands, so copies are not expanded into pairs. Fingerprints that
    share a band of slots are joined to the band's least and greatest member, and
    the Jaccard similarity of the shingle sets decides. So in a group of many near
    copies each is paired with a few others only. Null ids and texts without
    words are left out; an empty table gives no pairs.
    """
    prints = with_fingerprint(docs.select("doc_id", "text").where("doc_id is not null"))
    one = F.min(F.struct("doc_id", "text"))
    classes = saved(prints.where(F.col("fingerprint") != "f" * SLOTS * DIGITS).groupBy("fingerprint").agg(one.alias("one"))
                    .select("one.*", "fingerprint"), "fingerprint-classes")
    width = BAND_SLOTS * DIGITS
    bands = [F.concat(F.lit(f"{i}:"), F.substring("fingerprint", i * width + 1, width)) for i in range(SLOTS // BAND_SLOTS)]
    members = classes.select("doc_id", F.explode(F.array(*bands)).alias("band"))
    ends = saved(members.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                 .where("low < high"), "fingerprint-bands")
    pairs = (members.join(ends, "band").select("doc_id", F.explode(F.array("low", "high")).alias("like_id"))
             .where("doc_id <> like_id")
             .select(F.least("doc_id", "like_id").alias("doc_id"), F.greatest("doc_id", "like_id").alias("like_id")).distinct())
    texts = classes.select("doc_id", "text")
    both = (pairs.join(texts, "doc_id")
            .join(texts.select(F.col("doc_id").alias("like_id"), F.col("text").alias("like_text")), "like_id"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            found = []
            for a, b in zip(batch.column("text").to_pylist(), batch.column("like_text").to_pylist(), strict=True):
                x, y = (np.unique(reader.shingles([t])[1]) for t in (a, b))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                found.append(shared / (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("like_id"), pa.array(found, pa.float64())],
                ["doc_id", "like_id", "similarity"])

    return both.mapInArrow(verify, StructType([*both.select("doc_id", "like_id").schema, StructField("similarity", DoubleType())])).where(F.col("similarity") >= threshold)
