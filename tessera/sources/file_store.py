"""A payload store of one file per blob, named by its data handle.

Writing and reading happen inside Python workers through ``pyarrow.fs``, which
speaks to local, HDFS and object-store file systems alike; Spark spreads the
files over tasks. Reading opens only the files of the rows it is given, so a
sample of tiles costs only the sampled files' bytes, and a zero-byte file is
read as a valid empty tile (Spark's ``binaryFile`` source would skip it).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import tile_codec


def _filesystem(folder: str):
    from pyarrow import fs

    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    elif "://" not in folder:
        folder = "file://" + folder
    filesystem, base = fs.FileSystem.from_uri(folder)
    return filesystem, base.rstrip("/")


def _writer(folder: str):
    def run(batches):
        filesystem, base = _filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            handles = batch.column("data_handle").to_pylist()
            payloads = batch.column("payload").to_pylist()
            sizes = []
            for handle, payload in zip(handles, payloads):
                if "/" in handle or handle in (".", ".."):
                    raise ValueError(f"data_handle {handle!r} is not a file name")
                with filesystem.open_output_stream(f"{base}/{handle}") as out:
                    out.write(payload)
                sizes.append(len(payload))
            yield pa.RecordBatch.from_arrays([pa.array(handles, pa.string()), pa.array(sizes, pa.int64())],
                                             names=["data_handle", "bytes_written"])

    return run


def write_blob_files(payloads: DataFrame, folder: str) -> DataFrame:
    """Write every distinct blob as ``<folder>/<data_handle>`` holding exactly its bytes.

    Returns a lazy frame (data_handle, bytes_written); running it writes the
    files. Repeated blob rows are written once; rewriting a file gives the
    same bytes, so a retried task is harmless.
    """
    blobs = payloads.select("data_handle", "payload").dropDuplicates(["data_handle"])
    schema = T.StructType([T.StructField("data_handle", T.StringType()),
                           T.StructField("bytes_written", T.LongType())])
    return blobs.mapInArrow(_writer(folder), schema)


def _reader(folder: str, fail: bool):
    def run(batches):
        from pyarrow import fs

        filesystem, base = _filesystem(folder)
        for batch in batches:
            handles = batch.column("data_handle").to_pylist()
            payloads = []
            for handle in handles:
                path = f"{base}/{handle}"
                if handle is None or filesystem.get_file_info(path).type != fs.FileType.File:
                    payloads.append(None)
                    continue
                with filesystem.open_input_stream(path) as source:
                    payloads.append(source.read())
            counts, totals, errors = tile_codec.summarize_payloads(payloads, handles, fail)
            arrays = [batch.column(n) for n in batch.schema.names] + [counts, totals]
            names = list(batch.schema.names) + ["n_segments", "tile_total"]
            if not fail:
                arrays.append(errors)
                names.append("decode_error")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def read_tile_summaries(tiles: DataFrame, folder: str, fail: bool = True,
                        rows_per_task: int = 256) -> DataFrame:
    """Add n_segments and tile_total to ``tiles`` by opening only their files.

    The rows are spread over tasks first: a listing row is tiny, but it
    stands for a file read and a decode.
    """
    n = tiles.count()
    parts = max(1, min(-(-n // rows_per_task), tiles.sparkSession.sparkContext.defaultParallelism * 4))
    spread = tiles.repartition(parts)
    out = list(spread.schema.fields) + [T.StructField("n_segments", T.IntegerType()),
                                        T.StructField("tile_total", T.DoubleType())]
    if not fail:
        out.append(T.StructField("decode_error", T.StringType()))
    return spread.mapInArrow(_reader(folder, fail), T.StructType(out))


def count_files(written: DataFrame) -> DataFrame:
    """One row: blobs and bytes written by :func:`write_blob_files`."""
    return written.agg(F.count(F.lit(1)).alias("blobs"), F.sum("bytes_written").alias("bytes"))
