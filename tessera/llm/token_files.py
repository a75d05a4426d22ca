"""Token-id files: texts encoded once, packed in patched frame-of-reference blocks.

A file is a Parquet folder, so Spark commits it as a whole and can read it from
any store. Each row is a page of whole documents: their ids and lengths, and the
token ids in blocks of 128. A block stores the least id, and what each id
exceeds it by in as many bits as most of the block needs; the few larger values
stand in a list of exceptions. ``block_starts`` tells where each block begins.
"""

from __future__ import annotations

import functools
import os
import string
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ranges_before
from tessera.llm.text_arrays import slices, small_batches
from tessera.session import arrow_rows

BLOCK = 128
PAGE = 1 << 16  # ids in a page, unless one document has more
BATCH = 1000  # texts that a task sends to Python at once
WORD_BYTES = 200  # what a known word takes beside its letters
PERCENTILE = 0.9  # share of a block that its bit width must hold


def pack(ids: np.ndarray) -> dict[str, bytes | list[int] | int]:
    """Pack unsigned 32-bit ``ids``; ``unpack`` gives them back exactly."""
    n = len(ids)
    values = np.concatenate([ids, np.repeat(ids[-1:], -n % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    bases = values.min(axis=1) if n else np.zeros(0, np.uint32)
    values = values - bases[:, None]
    most = np.partition(values, int(PERCENTILE * BLOCK), axis=1)[:, int(PERCENTILE * BLOCK)]
    widths = np.ceil(np.log2(most.astype(float) + 1)).astype(np.uint8)
    large = values >> widths[:, None].astype(np.uint64) > 0
    places = np.flatnonzero(large)
    patches = values.ravel()[places]
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(values[own].astype("<u4").view(np.uint8), axis=1, bitorder="little").reshape(-1, BLOCK, 32)
        rows = np.packbits(bits[:, :, :width].reshape(len(own), -1), axis=1, bitorder="little")
        packed[starts[own][:, None] + np.arange(rows.shape[1])] = rows
    return {"n_ids": n, "bases": bases.astype("<u4").tobytes(), "widths": widths.tobytes(), "block_starts": starts[:-1].tolist(),
            "packed": packed.tobytes(), "patch_places": places.astype("<u4").tobytes(), "patches": patches.astype("<u4").tobytes()}


def unpack(page: dict) -> np.ndarray:
    """The ids that ``pack`` was given."""
    bases, widths = np.frombuffer(page["bases"], "<u4"), np.frombuffer(page["widths"], np.uint8)
    starts, packed = np.array(page["block_starts"], np.int64), np.frombuffer(page["packed"], np.uint8)
    values = np.zeros((len(bases), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        rows = packed[starts[own][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        values[own] = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little").view("<u4")
    values.ravel()[np.frombuffer(page["patch_places"], "<u4")] = np.frombuffer(page["patches"], "<u4")
    return (values + bases[:, None]).ravel()[: page["n_ids"]]


OTHER = "\n"  # stands for a sign that only the whole tokenizer can read


class Letters(dict):
    """What the tokenizer's model reads for each letter; OTHER for all other signs."""

    def __missing__(self, code: int) -> str:
        return OTHER


class KnownWords(dict):
    """The ids of each word as bytes; ``encode`` gives those of a word that is asked for the first time."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__({"": b""})
        self.encode = encode
        self.size = 0  # bytes that the words take, roughly

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        self.size += len(word) + WORD_BYTES
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and parts letters from other marks.

    With such a tokenizer a word has the same ids wherever it stands, so each
    distinct word is encoded once and texts are put together from their words.
    """

    def __init__(self, spec: str, end_id: int, most_bytes: int = 80_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        apart, together = (self.tokenizer.encode_batch(texts, add_special_tokens=False) for texts in (["some", "words"], ["some  words"]))
        if [i for e in apart for i in e.ids] != together[0].ids:
            raise ValueError("the tokenizer's tokens hold white space, so words cannot be encoded one by one")
        self.end, self.most_bytes = np.array([end_id], "<u4").tobytes(), most_bytes
        self.known = KnownWords(self.encode_word)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.tokenize = self.tokenizer.model.tokenize
        # Signs that can be cut off a word's end: no added token, which is read before all else, has them.
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(set(string.punctuation) - set("_'" + added))
        self.letters = Letters()
        for char in filter(str.isalpha, map(chr, range(0x250))):
            plain = self.tokenizer.normalizer.normalize_str(char) if self.tokenizer.normalizer else char
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain) if len(plain) == 1 and plain.isalpha() else []
            if len(pieces) == 1:
                self.letters[ord(char)] = pieces[0][0]
        probe = "".join(map(chr, self.letters))
        if self.tokenizer.encode(probe, add_special_tokens=False).ids != [t.id for t in self.tokenize(probe.translate(self.letters))]:
            self.letters.clear()

    def encode_word(self, word: str) -> bytes:
        core = word.rstrip(self.marks)
        if core and core != word and core[-1].isalnum():
            return self.known[core] + self.known[word[len(core) :]]
        # The model alone takes a quarter of the time, and needs no more for plain Latin letters.
        plain = word.translate(self.letters)
        if OTHER in plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        # In ASCII it is the word in another case; else it may be spelled like another word.
        if plain != word and plain.isascii():
            return self.known[plain]
        data = self.id_bytes
        return b"".join([data[t.id] for t in self.tokenize(plain)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian 32-bit integers."""
        if self.known.size > self.most_bytes:
            self.known = KnownWords(self.encode_word)
        ids_of = self.known.__getitem__
        return [b"".join([*map(ids_of, text.replace("\n", " ").split(" ")), self.end]) for text in texts]


@functools.cache
def word_encoder(spec: str, end_id: int) -> WordEncoder:
    """The encoder that a Python worker keeps for all of its tasks."""
    return WordEncoder(spec, end_id)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is a file of the tokenizers library whose tokens never span
    white space. Each document's ids are followed by ``end_id``, so a null or
    empty text is that id alone. Null ids come first; rows that share an id are
    ordered by text. An empty table gives files without pages.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, size, ids, lengths, held = None, 0, 0, [], [], []

        def page() -> pa.RecordBatch:
            row = {"part": TaskContext.get().partitionId(), "first": first, "doc_ids": ids, "lengths": lengths}
            return pa.RecordBatch.from_pylist([row | pack(np.frombuffer(b"".join(held), "<u4"))], schema=PAGE_SCHEMA)

        for batch in small_batches(batches):
            encoder = encoder or word_encoder(spec.value, end_id)
            names, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            for part in slices(texts):
                for name, data in zip(names[part], encoder.encode(texts[part]), strict=True):
                    ids.append(name)
                    lengths.append(len(data) // 4)
                    held.append(data)
                    size += lengths[-1]
                    if size >= PAGE:
                        yield page()
                        first, size, ids, lengths, held = first + size, 0, [], [], []
        if ids:
            yield page()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with arrow_rows(docs.sparkSession, BATCH):
        ordered.mapInArrow(run, PAGE_COLUMNS).write.parquet(path)


PAGE_COLUMNS = ("part int, first long, doc_ids array<long>, lengths array<long>, n_ids long, bases binary, widths binary, "
                "block_starts array<long>, packed binary, patch_places binary, patches binary")
PAGE_SCHEMA = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("bases", pa.binary()), ("widths", pa.binary()), ("block_starts", pa.list_(pa.int64())),
    ("packed", pa.binary()), ("patch_places", pa.binary()), ("patches", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of each document written to ``path``.

    ``start`` counts the ids of all documents before it, and ``token_ids`` has the
    document's own as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page = batch.slice(i, 1).to_pylist()[0]
                data, lengths = unpack(page).astype("<u4").tobytes(), np.array(page["lengths"])
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page["doc_ids"], pa.int64()), pa.array(starts + page["first"] + page["_before"]), pa.array(lengths),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    pages = spark.read.schema(PAGE_COLUMNS).parquet(path)
    before = ranges_before(pages.groupBy(F.col("part").alias("_range")).agg(F.sum("n_ids").alias("_n")))
    return (pages.join(before.withColumnRenamed("_range", "part"), "part")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary"))
