"""Sums of doubles without any rounding before the last step, so that every run gives the same bits.

Each length is a whole number of the smallest unit that doubles have. Whole numbers
add up exactly in any order, and only their total is rounded to a double.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import tile_codec
from tessera.operators import payloads as P
from tessera.operators import snapshot as S

UNIT = 1126  # doubles with a 53-bit whole number as mantissa are multiples of 2**-UNIT


def exact_sum(values: np.ndarray) -> int:
    """The sum of finite doubles, in units of 2**-UNIT."""
    fractions, exponents = np.frexp(values)
    mantissas = np.ldexp(fractions, 53).astype(np.int64)
    total = 0
    for exponent in np.unique(exponents).tolist():
        own = mantissas[exponents == exponent]
        # The two halves of up to 2**31 mantissas add up within 64 bits.
        total += (int((own >> 32).sum()) << 32) + int((own & 0xFFFFFFFF).sum()) << exponent - 53 + UNIT
    return total


def rounded(total: int) -> float:
    """The double nearest to ``total`` units, to the even one of two equally near; infinite beyond the range of doubles."""
    try:
        return total / (1 << UNIT)  # Python rounds the quotient of whole numbers correctly
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


def to_bytes(total: int) -> bytes:
    return total.to_bytes(total.bit_length() // 8 + 1, "little", signed=True)


def blob_sums(payloads: DataFrame) -> DataFrame:
    """One row per stored handle: n_segments, the exact sum of finite lengths, the sum of all others, and decode_error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cls = tile_codec.road_tile_class()
        for batch in batches:
            rows = []
            for handle, payload in zip(batch.column("data_handle"), batch.column("payload"), strict=True):
                try:
                    lengths = np.array([s.length for s in tile_codec.parse(cls, payload.as_py(), None).segment], float)
                except tile_codec.TileDecodeError:
                    rows.append((handle.as_py(), None, None, None, "undecodable"))
                    continue
                finite = np.isfinite(lengths)
                rows.append((handle.as_py(), len(lengths), to_bytes(exact_sum(lengths[finite])), float(sum(lengths[~finite].tolist())), None))
            kinds = [pa.string(), pa.int64(), pa.binary(), pa.float64(), pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["data_handle", "n_segments", "finite", "other", "decode_error"])

    return payloads.select("data_handle", "payload").where("data_handle is not null and payload is not null").mapInArrow(
        run, "data_handle string, n_segments long, finite binary, other double, decode_error string").dropDuplicates(["data_handle"])


def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sums of all rows of a task."""
    n, finite, other = 0, 0, 0.0
    for batch in batches:
        n += sum(batch.column("n_segments").to_pylist())
        finite += sum(int.from_bytes(value, "little", signed=True) for value in batch.column("finite").to_pylist())
        other += sum(batch.column("other").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([to_bytes(finite)]), pa.array([other])], ["n_segments", "finite", "other"])


def reproducible_layer_total(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """One row: n_segments, and total, the double nearest to the exact sum of all lengths.

    The bits of ``total`` do not depend on order, files or tasks. Infinite and undefined
    lengths give what adding them gives. A missing or undecodable blob fails the job.
    """
    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = next(added_up(batches))
        n, finite, other = (column[0].as_py() for column in row.columns)
        # Zero has no sign in a sum of whole numbers, so an empty sum is 0.0.
        total = rounded(int.from_bytes(finite, "little", signed=True)) if other == 0 else other
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total])], ["n_segments", "total"])

    tiles = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    sums = blob_sums(P.referenced_blobs(payloads, tiles)).withColumn("_found", F.lit(True))
    fault = P.fault_of(F.col("_found").isNotNull(), F.col("decode_error"))
    live = P.without_faults(tiles.join(sums, "data_handle", "left"), fault).select("n_segments", "finite", "other")
    # One row for each task comes together in the last one.
    return live.mapInArrow(added_up, "n_segments long, finite binary, other double").repartition(1).mapInArrow(last, "n_segments long, total double")
