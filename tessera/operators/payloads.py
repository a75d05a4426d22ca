"""Fetching and decoding tile payloads.

Whatever a job needs, :func:`referenced_blobs` first drops the blobs that its
tiles do not refer to, in the task that scans them. Then one of two plans follows:

* :func:`blob_summaries` decodes each blob where it is scanned (a narrow
  ``mapInArrow``) and keeps only a few numbers per blob, so the payload bytes
  are never shuffled; only the small summaries travel to the join with the
  snapshot. This is the plan for totals.
* :func:`fetch_payloads` shuffles the tiles' own blobs to the tiles; use it when
  the bytes or the segments themselves are needed.

Blob rows may repeat as exact copies; both plans count a blob once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import tile_codec

ROAD_FIELDS = ("segment_id", "length", "road_class")

# How blobs of given handles are found depends on the number of handles: up to the first,
# the scan gets them as filters that Parquet can skip pages by; up to the second, they are
# broadcast (about 60 MB); for more, a bitmap of their hashes is. The result is the same.
MAX_FILTER_HANDLES = 1_000
MAX_BROADCAST_HANDLES = 1_000_000
MAX_BITMAP_BITS = 1 << 32  # 512 MB


def _segment_type(fields: Sequence[str]) -> T.ArrayType:
    spark_types = {"segment_id": T.LongType(), "length": T.DoubleType(),
                   "road_class": T.IntegerType(), "speed_category": T.IntegerType()}
    return T.ArrayType(T.StructType([T.StructField(f, spark_types[f], False) for f in fields]), False)


def _decoder(kind: str, payload_col: str, handle_col: str | None, fields: Sequence[str],
             fail: bool, drop_payload: bool):
    """The ``mapInArrow`` function adding decoded columns to each batch."""
    fields = tuple(fields)

    def run(batches):
        for batch in batches:
            payloads = batch.column(payload_col).to_pylist()
            handles = (batch.column(handle_col).to_pylist() if handle_col
                       else [None] * batch.num_rows)
            names = [n for n in batch.schema.names if not (drop_payload and n == payload_col)]
            arrays = [batch.column(n) for n in names]
            if kind == "summary":
                counts, totals, errors = tile_codec.summarize_payloads(payloads, handles, fail)
                arrays += [counts, totals]
                names += ["n_segments", "tile_total"]
            elif kind == "classes":
                sums, errors = tile_codec.sum_by_class(payloads, handles, fail)
                arrays.append(sums)
                names.append("classes")
            else:
                lists, errors = tile_codec.decode_segment_lists(payloads, handles, fields, fail)
                arrays.append(lists)
                names.append("segments")
            if not fail:
                arrays.append(errors)
                names.append("decode_error")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def decode_column(df: DataFrame, kind: str = "segments", payload_col: str = "payload",
                  handle_col: str | None = "data_handle", fields: Sequence[str] = ROAD_FIELDS,
                  fail: bool = True, drop_payload: bool = True) -> DataFrame:
    """Decode the road-tile payloads in ``payload_col``.

    ``kind='segments'`` adds ``segments`` (array of structs of ``fields``, in
    payload order); ``kind='summary'`` adds ``n_segments`` and ``tile_total``;
    ``kind='classes'`` adds ``classes``, these two for each road class.
    A null payload counts as a missing blob. With ``fail`` a missing or
    undecodable payload fails the job; otherwise the new columns are null and
    ``decode_error`` says ``missing`` or ``undecodable``.
    """
    out = [f for f in df.schema.fields if not (drop_payload and f.name == payload_col)]
    if kind == "summary":
        out += [T.StructField("n_segments", T.IntegerType()), T.StructField("tile_total", T.DoubleType())]
    elif kind == "classes":
        out.append(T.StructField("classes", T.ArrayType(
            T.StructType.fromDDL("road_class int, n_segments long, total_length double"))))
    elif kind == "segments":
        out.append(T.StructField("segments", _segment_type(fields)))
    else:
        raise ValueError(f"unknown decode kind {kind!r}")
    if not fail:
        out.append(T.StructField("decode_error", T.StringType()))
    return df.mapInArrow(_decoder(kind, payload_col, handle_col, fields, fail, drop_payload),
                         T.StructType(out))


def blob_summaries(payloads: DataFrame) -> DataFrame:
    """One row per stored handle: payload_bytes, n_segments, tile_total, decode_error.

    Decoding happens where blobs are scanned; the per-blob rows are then
    de-duplicated by handle, which shuffles only these few columns.
    """
    decoded = decode_column(
        payloads.select("data_handle", "payload",
                        F.length("payload").cast("int").alias("payload_bytes")),
        kind="summary", fail=False)
    # Copies of a blob are identical, so any aggregate picks its values; numeric
    # buffers keep this a hash aggregate with map-side combining.
    bad = F.when(F.col("decode_error").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    per_blob = decoded.groupBy("data_handle").agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("n_segments").alias("n_segments"),
        F.max("tile_total").alias("tile_total"),
        F.max(bad).alias("_bad"))
    return per_blob.select("data_handle", "payload_bytes", "n_segments", "tile_total",
                           F.when(F.col("_bad") == 1, F.lit("undecodable")).alias("decode_error"))


def referenced_blobs(payloads: DataFrame, tiles: DataFrame) -> DataFrame:
    """``payloads`` without the blobs that no row of ``tiles`` (data_handle, ...) refers to.

    Payloads are not shuffled. With very many handles a few percent of other blobs stay.
    """
    handles = tiles.select("data_handle").where("data_handle is not null").distinct()
    n = handles.count()
    if n <= MAX_FILTER_HANDLES:
        return lookup_blobs(payloads, [r.data_handle for r in handles.sort("data_handle").collect()])
    if n <= MAX_BROADCAST_HANDLES:
        return payloads.join(F.broadcast(handles), "data_handle", "left_semi")
    return payloads.where("data_handle is not null").transform(_in_bitmap, handles, min(MAX_BITMAP_BITS, 1 << (16 * n).bit_length()))


def _in_bitmap(payloads: DataFrame, handles: DataFrame, bits: int) -> DataFrame:
    """Rows whose handle's hash is one of those of ``handles``; the bitmap of all hashes takes ``bits`` / 8 bytes."""
    place = F.pmod(F.xxhash64("data_handle"), F.lit(bits))
    bitmaps = handles.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bitmap"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = payloads.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_bucket")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*payloads.columns)


def blob_sizes(payloads: DataFrame) -> DataFrame:
    """One row per stored handle: payload_bytes and uploaded_at, without reading payloads where their size is stored."""
    size = F.col("payload_bytes") if "payload_bytes" in payloads.columns else F.length("payload").cast("int")
    return payloads.groupBy("data_handle").agg(F.max(size).alias("payload_bytes"), F.min("uploaded_at").alias("uploaded_at"))


def lookup_blobs(payloads: DataFrame, handles: Sequence[str]) -> DataFrame:
    """The blob rows of a few ``handles``, without reading the others' bytes where the store allows it.

    The handles become equality filters on the scan. In a store sorted by
    handle, such as the ingested one, Parquet then reads only the pages that
    may hold one of them.
    """
    # Longer lists would reach Parquet as a mere range from the least to the greatest value.
    found = [F.col("data_handle").isin(list(handles[i:i + 10])) for i in range(0, len(handles), 10)]
    while len(found) > 1:
        found = [a | b for a, b in zip(found[::2], found[1::2])] + found[len(found) // 2 * 2:]
    return payloads.where(found[0] if found else F.lit(False))


def blob_class_lengths(payloads: DataFrame) -> DataFrame:
    """One row per stored handle: ``classes``, its (road_class, n_segments, total_length), and decode_error.

    As in :func:`blob_summaries`, blobs are decoded and summed where they are
    scanned, and only the sums are shuffled.
    """
    decoded = decode_column(payloads.select("data_handle", "payload"), kind="classes", fail=False)
    return decoded.dropDuplicates(["data_handle"])


def fault_of(found: Column, decode_error: Column) -> Column:
    """The fault text of a tile's blob: null when present and decodable."""
    return F.when(~found, F.lit("missing")).otherwise(decode_error)


def without_faults(tiles: DataFrame, fault: Column) -> DataFrame:
    """``tiles``, or a job failure naming a tile whose blob has a fault.

    The check is a filter, so it runs whichever columns are read, also for a mere count.
    """
    return tiles.where(unless_fault(F.lit(True), fault))


def unless_fault(value: Column, fault: Column) -> Column:
    """``value``, or a job failure naming the tile if its blob has a fault."""
    return F.when(fault.isNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("tile "), F.col("tile_id"), F.lit(": "), fault, F.lit(" payload"))))


def attach_summaries(tiles: DataFrame, payloads: DataFrame, fail: bool = True) -> DataFrame:
    """Add payload_bytes, n_segments and tile_total to ``tiles`` (tile_id, data_handle, ...).

    With ``fail`` a live tile whose blob is missing or undecodable fails the
    job; otherwise ``fault`` is set and its numbers are null.
    """
    return join_summaries(tiles, blob_summaries(referenced_blobs(payloads, tiles)), fail)


def join_summaries(tiles: DataFrame, summaries: DataFrame, fail: bool = True) -> DataFrame:
    """As :func:`attach_summaries`, from summaries made before."""
    joined = tiles.join(summaries.withColumn("_found", F.lit(True)), "data_handle", "left")
    fault = fault_of(F.col("_found").isNotNull(), F.col("decode_error"))
    if fail:
        # The numbers carry the check too, as Spark may run a caller's filter on them before that on the fault.
        numbers = [unless_fault(F.col(n), fault).alias(n) for n in ("payload_bytes", "n_segments", "tile_total")]
        return without_faults(joined, fault).select(*tiles.columns, *numbers)
    return joined.select(*tiles.columns, "payload_bytes", "n_segments", "tile_total",
                         fault.alias("fault"))


def attach_class_lengths(tiles: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per row of ``tiles`` and road class in its blob, with road_class, n_segments and total_length.

    A missing or undecodable blob fails the job. Empty tiles give no rows.
    """
    return join_class_lengths(tiles, blob_class_lengths(referenced_blobs(payloads, tiles)))


def join_class_lengths(tiles: DataFrame, sums: DataFrame) -> DataFrame:
    """As :func:`attach_class_lengths`, from sums made before."""
    joined = tiles.join(sums.withColumn("_found", F.lit(True)), "data_handle", "left")
    checked = without_faults(joined, fault_of(F.col("_found").isNotNull(), F.col("decode_error")))
    # An outer explode keeps the rows of empty tiles until they were checked.
    return checked.select(*tiles.columns, F.explode_outer("classes").alias("c")).where("c is not null").select(*tiles.columns, "c.*")


def fetch_payloads(tiles: DataFrame, payloads: DataFrame, fail: bool = True) -> DataFrame:
    """Add ``payload`` and ``payload_bytes`` to ``tiles`` (tile_id, data_handle, ...).

    Only blobs of ``tiles`` are shuffled. Repeated blob rows are removed within the
    join's own partitioning. A tile without a blob fails the job with ``fail``;
    otherwise its payload is null.
    """
    blobs = referenced_blobs(payloads.select("data_handle", "payload"), tiles)
    joined = tiles.join(blobs, "data_handle", "left").dropDuplicates(tiles.columns)
    if fail:
        joined = without_faults(joined, fault_of(F.col("payload").isNotNull(), F.lit(None).cast("string")))
    return joined.select(*tiles.columns, "payload", F.length("payload").cast("int").alias("payload_bytes"))


def decode_tiles(tiles: DataFrame, payloads: DataFrame, fields: Sequence[str] = ROAD_FIELDS,
                 fail: bool = True) -> DataFrame:
    """Add ``segments`` to live ``tiles``, whose blobs alone are fetched and decoded."""
    fetched = fetch_payloads(tiles, payloads, fail=False)
    return decode_column(fetched.drop("payload_bytes"), kind="segments", fields=fields, fail=fail)


def explode_segments(decoded: DataFrame, keep: Sequence[str] = ("tile_id",)) -> DataFrame:
    """One row per segment entry with its 0-based position ``seq``."""
    return decoded.select(*keep, F.posexplode("segments").alias("seq", "s")).select(
        *keep, F.col("seq").cast("int").alias("seq"), "s.*")


def decode_by_descriptor(df: DataFrame, descriptor_set: bytes, message: str,
                         fields: Sequence[str] | None = None, payload_col: str = "payload",
                         output_col: str = "decoded", fail: bool = True) -> DataFrame:
    """Decode ``payload_col`` as ``message`` of any protobuf schema into a nested struct.

    ``descriptor_set`` is a serialized ``FileDescriptorSet``; ``fields`` are
    dotted paths to keep (``segment.length``), all fields when omitted.
    Repeated fields become arrays, maps become maps, enums their names. A
    null or undecodable payload fails the job with ``fail``; otherwise the
    struct is null and ``decode_error`` says why.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    keep = tile_codec.field_tree(fields)
    descriptor = tile_codec.message_class(descriptor_set, message).DESCRIPTOR
    struct = tile_codec.spark_type_of(descriptor, keep)
    arrow_type = to_arrow_type(struct)
    out = [f for f in df.schema.fields if f.name != payload_col] + [T.StructField(output_col, struct)]
    if not fail:
        out.append(T.StructField("decode_error", T.StringType()))

    def run(batches):
        cls = tile_codec.message_class(descriptor_set, message)
        for batch in batches:
            values, errors = [], []
            for payload in batch.column(payload_col).to_pylist():
                try:
                    values.append(tile_codec.message_to_python(tile_codec.parse(cls, payload, None), keep))
                    errors.append(None)
                except tile_codec.TileDecodeError:
                    if fail:
                        raise
                    values.append(None)
                    errors.append("missing" if payload is None else "undecodable")
            names = [n for n in batch.schema.names if n != payload_col]
            arrays = [batch.column(n) for n in names] + [pa.array(values, arrow_type)]
            names.append(output_col)
            if not fail:
                arrays.append(pa.array(errors, pa.string()))
                names.append("decode_error")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, T.StructType(out))
