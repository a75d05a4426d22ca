"""Road payloads stored as chunks that tile versions share.

A rewrite keeps most bytes of a payload. Payloads are cut where their own bytes say
so, not at fixed places, so the parts before and after a change give the same chunks
as before and are stored once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import payloads as P
from tessera.operators.quality import road_layers
from tessera.sources.catalog import Catalog

WINDOW = 16  # bytes whose CRC-32 decides about a cut after them
MEAN = 64  # one window in so many leads to a cut
DIGEST = 16  # bytes of a chunk's SHA-256 that name it; the check of the stored blobs would find two chunks of one name
BATCH = 4_000_000  # bytes of payloads that a task cuts before it passes their chunks on


def window_tables() -> np.ndarray:
    """What each byte at each place of a window adds to the CRC-32 of a window of zeros."""
    zeros = bytes(WINDOW)
    return np.array([[zlib.crc32(zeros[:i] + bytes([b]) + zeros[i + 1 :]) ^ zlib.crc32(zeros) for b in range(256)] for i in range(WINDOW)], np.uint32)


def chunks(payload: bytes, tables: np.ndarray) -> list[bytes]:
    """``payload`` cut after each window whose CRC-32 is a multiple of MEAN."""
    data = np.frombuffer(payload, np.uint8)
    n = max(0, len(data) - WINDOW + 1)
    crc = np.full(n, zlib.crc32(bytes(WINDOW)), np.uint32)
    for i in range(WINDOW):
        crc ^= tables[i][data[i : i + n]]
    ends = [*(np.flatnonzero(crc % MEAN == 0) + WINDOW).tolist(), len(data)]
    return [payload[a:b] for a, b in zip([0, *ends], ends, strict=False) if a < b]


def cut_blobs(blobs: DataFrame) -> DataFrame:
    """One row for each chunk of ``blobs`` (data_handle, payload), in order: data_handle, seq, digest, chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, found, size = window_tables(), [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["data_handle", "seq", "digest", "chunk"])

        for batch in batches:
            for handle, payload in zip(batch.column("data_handle"), batch.column("payload"), strict=True):
                name = handle.as_py()
                found += [(name, seq, sha256(chunk).digest()[:DIGEST], chunk) for seq, chunk in enumerate(chunks(payload.as_py(), tables))]
                size += len(payload.as_py())
                if size > BATCH:
                    yield batch_of(found)
                    found, size = [], 0
        yield batch_of(found)

    return blobs.select("data_handle", "payload").mapInArrow(run, "data_handle string, seq int, digest binary, chunk binary")


def chunk_lists(blobs: DataFrame) -> DataFrame:
    """One row for each of ``blobs`` (data_handle, payload): data_handle, n_bytes, digest, and the digests of its chunks in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = window_tables()
        for batch in batches:
            payloads = batch.column("payload").to_pylist()
            lists = [[sha256(chunk).digest()[:DIGEST] for chunk in chunks(payload, tables)] for payload in payloads]
            yield pa.RecordBatch.from_arrays(
                [batch.column("data_handle"), pa.array(map(len, payloads), pa.int32()), pa.array([sha256(p).hexdigest() for p in payloads], pa.string()),
                 pa.array(lists, pa.list_(pa.binary()))], ["data_handle", "n_bytes", "digest", "chunks"])

    return blobs.select("data_handle", "payload").mapInArrow(run, "data_handle string, n_bytes int, digest string, chunks array<binary>")


def write_chunk_store(refs: DataFrame, payloads: DataFrame, out: str) -> None:
    """Store the blobs that ``refs`` (layer, version, data_handle) refer to in the new folder ``out``.

    ``chunks`` has each layer's different chunks once (layer, digest, n_bytes, chunk), and
    ``blobs`` the ordered chunks of each blob and its layers (data_handle, n_bytes, digest, chunks, layers).
    The job fails if a blob cannot be rebuilt exactly from what was written.
    Payloads are cut where they are scanned, and each chunk is shuffled once to be
    stored and once to be checked.
    """
    spark = refs.sparkSession
    blobs = P.referenced_blobs(payloads, refs).where("payload is not null")
    owners = refs.groupBy("data_handle").agg(F.collect_set("layer").alias("layers"))
    chunk_lists(blobs).dropDuplicates(["data_handle"]).join(owners, "data_handle").write.parquet(f"{out}/blobs")
    stored = spark.read.parquet(f"{out}/blobs").withColumn("layer", F.explode("layers"))
    layers = stored.select("layer", F.explode("chunks").alias("digest")).groupBy("digest").agg(F.collect_set("layer").alias("layers"))
    cut_blobs(blobs).select("digest", "chunk").dropDuplicates(["digest"]).join(layers, "digest") \
        .select(F.explode("layers").alias("layer"), "digest", F.length("chunk").alias("n_bytes"), "chunk").write.parquet(f"{out}/chunks")
    # A blob's handle and digest go with its first chunk only, since all chunks are shuffled here.
    first = lambda name: F.when(F.coalesce("seq", F.lit(0)) == 0, F.col(name)).alias(name)
    listed = stored.withColumn("blob", F.monotonically_increasing_id()).select("layer", "blob", "data_handle", "digest", F.posexplode_outer("chunks").alias("seq", "c"))
    parts = listed.select("layer", "blob", first("data_handle"), first("digest"), "seq", "c") \
        .join(spark.read.parquet(f"{out}/chunks").select("layer", F.col("digest").alias("c"), "chunk"), ["layer", "c"], "left") \
        .select("blob", "data_handle", "digest", "seq", "chunk").repartition("blob")
    rebuilt = parts.groupBy("blob").agg(F.max("data_handle").alias("data_handle"), F.max("digest").alias("digest"),
                                        F.array_sort(F.collect_list(F.struct("seq", "chunk"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, F.coalesce(part["chunk"], F.lit(b""))))
    broken = rebuilt.where(F.sha2(joined, 256) != F.col("digest")).select("data_handle").head(1)
    if broken:
        raise RuntimeError(f"blob {broken[0].data_handle!r} cannot be rebuilt from its chunks")


def chunk_savings(refs: DataFrame, store: str) -> DataFrame:
    """Per layer and version: its blobs and their bytes, and the chunks and bytes that no smaller version has.

    Columns: layer, version, n_blobs, payload_bytes, new_chunks, new_bytes.
    """
    blobs = refs.sparkSession.read.parquet(f"{store}/blobs")
    written = refs.distinct().join(blobs.select("data_handle", "n_bytes"), "data_handle") \
        .groupBy("layer", "version").agg(F.count("*").alias("n_blobs"), F.sum("n_bytes").alias("payload_bytes"))
    first = refs.groupBy("data_handle", "layer").agg(F.min("version").alias("version")).join(blobs.select("data_handle", "chunks"), "data_handle") \
        .select("layer", "version", F.explode("chunks").alias("digest")).groupBy("layer", "digest").agg(F.min("version").alias("version"))
    sizes = refs.sparkSession.read.parquet(f"{store}/chunks").select("layer", "digest", "n_bytes")
    new = first.join(sizes, ["layer", "digest"]).groupBy("layer", "version").agg(F.count("*").alias("new_chunks"), F.sum("n_bytes").alias("new_bytes"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return written.join(new, ["layer", "version"], "left").select("layer", "version", "n_blobs", "payload_bytes", zero("new_chunks"), zero("new_bytes"))


def shared_chunk_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store all road payloads as shared chunks, and tell for each version how many bytes are new."""
    catalog, out = Catalog(spark, root), out or session.work_path(spark, "chunk_store", unique=True)
    refs = catalog.listing().where("data_handle is not null").join(F.broadcast(road_layers(catalog.layers())), "layer", "left_semi") \
        .select("layer", "version", "data_handle").distinct()
    write_chunk_store(refs, catalog.payloads(), out)
    return chunk_savings(refs, out)
