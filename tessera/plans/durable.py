"""Jobs that write results or keep durable progress.

Progress lives in folders below a state root (by default below the session's
checkpoint folder), so a job stopped at any point, or a lost executor,
costs at most the unit of work in flight: each unit is written by one Spark
job whose commit is atomic, and a unit counts as done only once its
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas, session
from tessera.functions import formatting
from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.sources.catalog import Catalog

log = logging.getLogger(__name__)


def publish_total_summary(spark: SparkSession, root: str, layer: str, version: int,
                          output: str | None = None, unit: str = "km") -> DataFrame:
    """Write the exact layer total as one text line in a single partition at ``output``.

    An existing output location is an error and is left unchanged. Returns
    the written line read back, in column ``value``.
    """
    path = output or session.work_path(spark, "published", unique=True)
    c = Catalog(spark, root)
    total = TT.exact_layer_total(c.listing(), c.payloads(), layer, version)
    line = total.select(formatting.length_text(F.col("total"), unit).alias("value"))
    line.coalesce(1).write.mode("errorifexists").text(path)
    return spark.read.text(path)


def _run_key(**params) -> str:
    return hashlib.sha1(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:20]


def _chunks(items: list[str], size: int) -> list[list[str]]:
    return [items[i:i + size] for i in range(0, len(items), size)] or [[]]


def resumable_exact_total(spark: SparkSession, root: str, layer: str, version: int,
                          state_root: str | None = None, files_per_unit: int | None = None) -> DataFrame:
    """Exact layer total from durable per-blob progress that survives stops and restarts.

    The blob store's files are processed in units; each unit's per-blob
    summaries are written once, and a restart skips units already committed.
    The total comes from joining the snapshot to all stored summaries, so
    every live tile counts exactly once whatever the progress was. Progress
    is keyed by the parameters and the input files, so other parameters never
    reuse it.
    """
    c = Catalog(spark, root)
    files = sorted(c.payloads().inputFiles())
    key = _run_key(job="exact", layer=layer, version=version, files=files, listing=c.path("tile_listing"))
    run_dir = f"{(state_root or session.work_path(spark, 'progress')).rstrip('/')}/{key}"
    for i, unit in enumerate(_chunks(files, files_per_unit or session.unit_size(len(files)))):
        out = f"{run_dir}/unit={i:06d}"
        if session.path_exists(spark, f"{out}/_SUCCESS"):
            continue
        blobs = spark.read.schema(schemas.PAYLOADS).parquet(*unit)
        P.blob_summaries(blobs).write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(run_dir).drop("unit")
    summaries = stored.groupBy("data_handle").agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("n_segments").alias("n_segments"),
        F.max("tile_total").alias("tile_total"), F.max("decode_error").alias("decode_error"))
    snap = S.layer_snapshot(c.listing(), layer, version).select("tile_id", "data_handle")
    joined = snap.join(summaries.withColumn("_found", F.lit(True)), "data_handle", "left")
    fault = P.fault_of(F.col("_found").isNotNull(), F.col("decode_error"))
    return TT.layer_total(P.without_faults(joined, fault))


def _tile_totals_path(state_root: str, layer: str, version: int) -> str:
    return f"{state_root.rstrip('/')}/tile_totals/layer={layer}/version={version}"


def incremental_layer_total(spark: SparkSession, root: str, layer: str, version: int,
                            state_root: str | None = None) -> DataFrame:
    """Exact total at ``version`` from stored per-tile totals of ``version - 1``.

    A tile whose current blob is the stored one keeps its numbers. All others are
    read and decoded: those changed at ``version``, and those for which a late row
    of an older version has arrived since. The new per-tile totals are stored for
    the next run. Without stored totals of the previous version, a full run at that
    version creates them first. A tile whose blob is missing or undecodable is
    stored with its fault and read again; it fails the job only while it is live.
    """
    if version < 1:
        raise ValueError("incremental totals need a version >= 1")
    state_root = state_root or session.work_path(spark, "incremental")
    c = Catalog(spark, root)
    listing, payloads = c.listing(), c.payloads()
    columns = ["tile_id", "data_handle", "n_segments", "tile_total", "fault"]
    previous_path = _tile_totals_path(state_root, layer, version - 1)
    if not session.path_exists(spark, f"{previous_path}/_SUCCESS"):
        TT.tile_length_totals(listing, payloads, layer, version - 1, fail=False).select(*columns) \
            .write.mode("overwrite").parquet(previous_path)
    previous = spark.read.parquet(previous_path).where("fault is null")
    live = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    kept = live.join(previous, ["tile_id", "data_handle"])
    fresh = P.attach_summaries(live.join(previous, ["tile_id", "data_handle"], "left_anti"), payloads, fail=False)
    current_path = _tile_totals_path(state_root, layer, version)
    kept.select(*columns).union(fresh.select(*columns)).write.mode("overwrite").parquet(current_path)
    stored = P.without_faults(spark.read.parquet(current_path), F.col("fault"))
    return TT.layer_total(stored).select(F.lit(version).cast("bigint").alias("version"), "*")


def log_total(df: DataFrame, column: str, layer: str, version: int) -> DataFrame:
    """Log a one-row result's ``column`` in whole meters with the layer and version it is for.

    The row is computed once and kept, so returning the frame does not
    recompute the job.
    """
    kept = df.cache()
    row = kept.select(formatting.length_text(F.col(column), "m").alias("text")).first()
    log.info("%s of layer %s at version %d: %s", column, layer, version, row["text"] if row else None)
    return kept
