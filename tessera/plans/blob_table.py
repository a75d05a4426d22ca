"""The ingested blob table as a store to look single blobs up in.

The raw blob store is in no order, so finding a few blobs there means reading all
of them. The ingested table is sorted by handle in small pages, and a lookup reads
only the pages that may hold its handles.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import payloads as P
from tessera.plans import tables
from tessera.sources.catalog import Catalog

log = logging.getLogger(__name__)

# Vectored reads are missing in Spark's count of the bytes that tasks read.
COUNTED = {"parquet.hadoop.vectored.io.enabled": "false"}


def current_blob_table(spark: SparkSession, root: str, base: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """The ingested table of a catalog's blobs: data_handle, payload, payload_bytes, uploaded_at.

    Blobs are ingested first if the raw store's files have changed since the last
    time; otherwise nothing but their names, sizes and times is looked at.
    ``options`` are those of the table's Parquet reader.
    """
    catalog = Catalog(spark, root)
    base = base or session.stored_path(spark, "ingest_payloads", root)
    files = repr(session.stored_files(spark, catalog.path("tile_payloads")))
    marker = f"{base}/ingested/{hashlib.sha1(files.encode()).hexdigest()}"
    if not session.path_exists(spark, marker):
        tables.ingest_tile_payloads(spark, catalog.payloads(), f"{base}/table", f"{base}/quarantine")
        session.write_marker(spark, marker)
    return tables.ingested_payloads(spark, f"{base}/table", f"{base}/quarantine", options)


def most_changed_tile_handles(listing: DataFrame, layer: str) -> list[str]:
    """All handles ever written for the tile of ``layer`` with the most changes, ties broken by the least tile_id."""
    changes = listing.where(F.col("layer") == layer).select("tile_id", "version", "data_handle").distinct()
    tile = changes.groupBy("tile_id").agg(F.count_distinct("version").alias("n")).orderBy(F.desc("n"), "tile_id").first()
    if tile is None:
        return []
    # A tile has one handle for each version at most.
    return sorted(r.data_handle for r in changes.where(F.col("tile_id") == tile.tile_id).where("data_handle is not null")
                  .select("data_handle").distinct().collect())


def point_lookup(spark: SparkSession, store: DataFrame, handles: Sequence[str]) -> tuple[DataFrame, int]:
    """The blobs of a few ``handles`` in ``store``, and the bytes that were read to find them.

    One row for each different handle: data_handle, found, payload, payload_bytes.
    A handle that the store lacks has found false and nulls. The lookup runs at once
    and its result is stored, so that the bytes are counted and read a single time.
    ``store`` must be read with the options COUNTED for a full count.
    """
    wanted = sorted({h for h in handles if h is not None})
    group, path = uuid.uuid4().hex, session.work_path(spark, "lookups", unique=True)
    rows = spark.createDataFrame([(h,) for h in wanted], "data_handle string")
    blobs = P.lookup_blobs(store, wanted).select("data_handle", "payload", F.lit(True).alias("found")).dropDuplicates(["data_handle"])
    found = rows.join(blobs, "data_handle", "left").select(
        "data_handle", F.coalesce("found", F.lit(False)).alias("found"), "payload", F.length("payload").alias("payload_bytes"))
    spark.sparkContext.setJobGroup(group, "blob lookup")
    try:
        found.write.parquet(path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)
    return spark.read.schema(found.schema).parquet(path), session.bytes_read(spark, group)


def blob_store_point_lookup(spark: SparkSession, root: str, handles: Sequence[str] | None = None,
                            layer: str = "road-topology") -> DataFrame:
    """Fetch the blobs of ``handles`` from the ingested table, and log the bytes read beside those of the whole store.

    Without ``handles``, those of the most often changed tile of ``layer`` are fetched.
    """
    catalog = Catalog(spark, root)
    store = current_blob_table(spark, root, options=COUNTED)
    handles = most_changed_tile_handles(catalog.listing(), layer) if handles is None else handles
    found, read = point_lookup(spark, store, handles)
    whole = sum(size for _, size, _ in session.stored_files(spark, catalog.path("tile_payloads")))
    log.info("lookup of %d handles read %d bytes; a full scan of the blob store reads %d", len(set(handles)), read, whole)
    return found
