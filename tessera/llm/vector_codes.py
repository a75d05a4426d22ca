"""Compress vectors: each of their eight parts becomes the number of the nearest entry in a codebook.

Codebooks are fitted by Lloyd's method, in whole numbers, so that every run gives
the same bits. Parts live in tables bucketed by their owner, which is a codebook
entry of one part position, split further by a salt. Owners sum up the parts that
live with them; after each update only parts that now belong to another entry are
shuffled, and all others stay in their bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessera.llm.common import saved
from tessera.session import work_path

POSITIONS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
OWNER = ["position", "entry", "salt"]
BUCKET = 2_000_000  # parts that a bucket should hold at most
MOST_BUCKETS = 100_000  # Spark's own limit


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def whole(vectors: np.ndarray) -> np.ndarray:
    """The components as integers, rounded down after scaling; squared distances between them fit 64 bits."""
    values = np.floor(vectors.astype(np.float64) * SCALE)
    if values.size and 4.0 * values.shape[1] * np.square(values).max() >= 2**63:
        raise ValueError("vector components are too large for exact distances")
    return values.astype(np.int64)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of the nearest entry, the lowest of equally near ones, and the squared distance."""
    distance = np.square(parts).sum(1)[:, None] - 2 * parts @ book.T + np.square(book).sum(1)
    entry = distance.argmin(1)
    return entry, distance[np.arange(len(parts)), entry]


def split(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """One row for each part of ``vectors`` (row, vec_id, label, embedding), with its nearest entry.

    The id and the label go with the part at position 0 only.
    """
    width = books.shape[2]
    names = ["row", "vec_id", "label", *OWNER, *(f"c{i}" for i in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = batch.column("row").to_numpy(), batch.column("embedding")
            if set(found.value_lengths().unique().to_pylist()) - {POSITIONS * width}:
                raise ValueError(f"all vectors must have {POSITIONS * width} components")
            values = whole(found.flatten().to_numpy().reshape(len(row), -1)).reshape(len(row), POSITIONS, width)
            for position, book in enumerate(books):
                own = [batch.column(n) if position == 0 else pa.nulls(len(row), batch.column(n).type) for n in ("vec_id", "label")]
                entry, _ = nearest(values[:, position], book)
                owner = [pa.array(np.full(len(row), position, np.int32)), pa.array(entry.astype(np.int32)), pa.array((row % salts).astype(np.int32))]
                columns = [pa.array(values[:, position, i].astype(np.int32)) for i in range(width)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *own, *owner, *columns], names)

    carried = vectors.select(*names[:3]).schema
    return vectors.mapInArrow(run, StructType([*carried, *(StructField(n, IntegerType()) for n in names[3:])]))


def assigned(members: DataFrame, books: np.ndarray, moved: bool | None = None) -> DataFrame:
    """``members`` with the entry now nearest and the squared distance to it.

    With ``moved``, only those whose entry changed (or did not change) are returned.
    """
    columns = [f"c{i}" for i in range(books.shape[2])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            parts = np.stack([batch.column(c).to_numpy() for c in columns], 1).astype(np.int64)
            entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
            for p in np.unique(position).tolist():
                own = position == p
                entry[own], distance[own] = nearest(parts[own], books[p])
            batch = batch.set_column(batch.schema.get_field_index("entry"), "entry", pa.array(entry.astype(np.int32)))
            batch = batch.append_column("distance", pa.array(distance))
            yield batch if moved is None else batch.filter(pa.array((entry != before) == moved))

    return members.mapInArrow(run, StructType([*members.schema, StructField("distance", LongType())]))


def updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of its parts, rounded down; unused entries stay.

    Owners sum their own buckets without a shuffle; only one row of sums for each is brought together.
    """
    columns = [f"c{i}" for i in range(books.shape[2])]
    sums = members.groupBy(*OWNER).agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns])
    books = books.copy()
    for r in sums.groupBy("position", "entry").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).collect():
        books[r.position, r.entry] = [r[c] // r.n for c in columns]
    return books


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks by position, entry and component.

    Returns (vec_id, label, code, error): eight entry numbers for each vector, and
    the squared distance to what they stand for, in units of 1/4096. Vectors that
    are null or hold null or non-finite components are left out. Codebooks start
    from the vectors with the 16 smallest ids, or from all if there are fewer; null
    ids come last, and vectors that share an id are ordered by their components.
    Repeated rows are compressed each. Without any vector, the result and the
    codebooks are empty. Vectors must have equally many components, a multiple of
    eight.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding")))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    if not first:
        nothing = kept.select("vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return nothing.where("false"), np.zeros((POSITIONS, 0, 0), np.int64)
    if {len(r.embedding) % POSITIONS for r in first} != {0} or len({len(r.embedding) for r in first}) > 1:
        raise ValueError(f"vectors must have equally many components, a multiple of {POSITIONS}")
    books = whole(np.array([r.embedding for r in first])).reshape(len(first), POSITIONS, -1).swapaxes(0, 1)
    buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, kept.count() * POSITIONS // BUCKET))
    # So many salts that the buckets fill evenly even if one entry of each position owns all parts.
    salts = 1 + 2 * buckets // POSITIONS
    place = f"tessera_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {place} LOCATION '{work_path(spark, 'llm', place)}'")

    def settled(parts: DataFrame, name: str) -> DataFrame:
        parts.write.bucketBy(buckets, *OWNER).saveAsTable(f"{place}.{name}")
        return spark.table(f"{place}.{name}")

    parts = split(kept.withColumn("row", F.monotonically_increasing_id()), books, salts)
    members = settled(parts.repartition(buckets, *OWNER), "round_0")
    for i in range(1, ROUNDS):
        books = updated(members, books)
        movers = assigned(members, books, moved=True).repartition(buckets, *OWNER)
        members = settled(assigned(members, books, moved=False).union(movers).drop("distance"), f"round_{i}")
        spark.sql(f"DROP TABLE {place}.round_{i - 1}")
    books = updated(members, books)
    entries = [F.max(F.when(F.col("position") == p, F.col("entry"))) for p in range(POSITIONS)]
    codes = saved(assigned(members, books).groupBy("row").agg(
        F.max("vec_id").alias("vec_id"), F.max("label").alias("label"), F.array(*entries).alias("code"), F.sum("distance").alias("error")).drop("row"), "codes")
    spark.sql(f"DROP DATABASE {place} CASCADE")
    return codes, books
