"""Maintained tables: ingestion with quarantine, decoded segments, snapshots, exports.

Each job writes Parquet folders and returns the table it maintains, read
back. Writes are idempotent: a rerun over the same input adds nothing, and a
stopped run leaves only whole, committed units behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import schemas, session
from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.operators.quality import road_layers

LISTING_KEY = ["layer", "tile_id", "version"]

BLOB = "data_handle string, payload binary, payload_bytes int, uploaded_at timestamp, digest string"
HELD = "data_handle string, payload binary, uploaded_at timestamp, reason string"

# Pages of few rows in every column, since those of the handle column decide what
# a lookup skips, and no dictionary, since handles and payloads all differ.
SMALL_PAGES = {"parquet.page.row.count.limit": "32", "parquet.enable.dictionary": "false"}


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not session.path_exists(spark, f"{path}/_SUCCESS"):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                partition_by: list[str] | None = None) -> None:
    """Append rows whose key is not yet stored at ``path`` (idempotent append)."""
    existing = _read_or_none(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(*key).distinct(), key, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    session.write_marker(spark, f"{path}/_SUCCESS")


def validate_listing(raw: DataFrame, layers: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct raw listing rows with ``reason``: null when valid, else the first rule broken.

    Rules: the layer is known; the version is a catalog version; tile_id is
    not empty; data_handle is null exactly when deleted; a quadtile layer's
    tile_id is the decimal form of t with 4^level <= t < 2 * 4^level; and no
    two different rows share (layer, tile_id, version).
    """
    rows = raw.distinct()
    dims = layers.select("layer", "partitioning", "tile_level", F.lit(True).alias("_known_layer"))
    known_versions = versions.select("version", F.lit(True).alias("_known_version"))
    joined = rows.join(F.broadcast(dims), "layer", "left").join(F.broadcast(known_versions), "version", "left")
    t = F.col("tile_id").try_cast("long")
    low = F.expr("shiftleft(1L, 2 * tile_level)")
    quad_ok = (F.col("tile_id").rlike("^[1-9][0-9]*$") & (t >= low) & (t < low * 2))
    broken = (F.when(F.col("_known_layer").isNull(), "unknown_layer")
              .when(F.col("_known_version").isNull(), "unknown_version")
              .when(F.col("tile_id").isNull() | (F.col("tile_id") == ""), "empty_tile_id")
              .when(F.col("deleted").isNull() | (F.col("data_handle").isNull() != F.col("deleted")),
                    "handle_mismatch")
              .when((F.col("partitioning") == "quadtile") & ~F.coalesce(quad_ok, F.lit(False)), "bad_tile_id"))
    # Only rows that are valid by themselves can be in conflict.
    valid = F.count(F.when(broken.isNull(), 1)).over(Window.partitionBy(*LISTING_KEY))
    reason = F.when(broken.isNull() & (valid > 1), "conflicting_rows").otherwise(broken)
    return joined.select(*raw.columns, reason.alias("reason"))


def ingest_tile_listing(spark: SparkSession, raw_path: str, layers: DataFrame, versions: DataFrame,
                        table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw listing files with the listing schema into a table partitioned by layer.

    Valid distinct rows are appended unless already stored; invalid rows go
    to the quarantine with their reason. Returns the clean table.
    """
    raw = spark.read.schema(schemas.LISTING).parquet(raw_path)
    checked = validate_listing(raw, layers, versions).cache()
    try:
        clean = checked.where(F.col("reason").isNull()).drop("reason")
        bad = checked.where(F.col("reason").isNotNull())
        append_new(spark, clean, table_path, LISTING_KEY, partition_by=["layer"])
        append_new(spark, bad, quarantine_path, LISTING_KEY + ["reason"])
    finally:
        checked.unpersist()
    return spark.read.schema(schemas.LISTING).parquet(table_path).select(*raw.columns)


def ingest_tile_payloads(spark: SparkSession, payloads: DataFrame, table_path: str,
                         quarantine_path: str, partitions: int | None = None) -> DataFrame:
    """Load blobs into a table keyed and range-ordered by handle, one row per handle.

    Rows equal in handle and bytes are one blob (earliest upload kept). A
    handle stored with different bytes, in this load or an earlier one, is a
    conflict: all its rows are in the quarantine, and the table returned has
    none of them. Conflicts are found on SHA-256 digests, so only handles and
    digests are shuffled for the check; the payloads are shuffled once, into the
    order of the table. It is range-partitioned and sorted by handle in small
    pages, so a lookup of a few handles skips most pages.
    """
    empty = lambda schema: spark.createDataFrame([], schema)
    stored = _read_or_none(spark, table_path, BLOB) or empty(BLOB)
    known = (_read_or_none(spark, quarantine_path, HELD) or empty(HELD)).select("data_handle").distinct()
    digests = payloads.select("data_handle", F.sha2("payload", 256).alias("digest"))
    new = digests.select("data_handle").distinct()
    earlier = stored.join(new, "data_handle", "left_semi").select("data_handle", "digest")
    differing = digests.union(earlier).groupBy("data_handle").agg(F.count_distinct("digest").alias("variants")).where("variants > 1")
    found = session.work_path(spark, "conflicts", unique=True)
    differing.select("data_handle").union(known.join(new, "data_handle", "left_semi")).distinct().write.parquet(found)
    conflicts = spark.read.schema("data_handle string").parquet(found)
    rows = payloads.select("data_handle", "payload", "uploaded_at")
    every = rows.union(stored.select("data_handle", "payload", "uploaded_at"))
    # The few conflicts are looked for where payloads are scanned; the join drops what a search for very many may leave.
    quarantined = P.referenced_blobs(every, conflicts).join(conflicts, "data_handle", "left_semi").select(
        "data_handle", "payload", "uploaded_at", F.lit("conflicting_payloads").alias("reason")).distinct()
    append_new(spark, quarantined, quarantine_path, ["data_handle", "payload", "uploaded_at"])
    # Handles that must not be added come along without a payload. They sort before the
    # blobs of the same handle, whose first row is then not one to add.
    left_out = conflicts.union(stored.select("data_handle")).select("data_handle", F.lit(None).cast("binary"), F.lit(None).cast("timestamp"))
    candidates = rows.dropna().union(left_out)
    ordered = candidates.repartitionByRange(partitions, "data_handle") if partitions else candidates.repartitionByRange("data_handle")
    first = F.row_number().over(Window.partitionBy("data_handle").orderBy("uploaded_at"))
    blobs = ordered.withColumn("_row", first).where("_row = 1 and payload is not null").select(
        "data_handle", "payload", F.length("payload").cast("int").alias("payload_bytes"), "uploaded_at", F.sha2("payload", 256).alias("digest"))
    blobs.write.mode("append").options(**SMALL_PAGES).parquet(table_path)
    session.write_marker(spark, f"{table_path}/_SUCCESS")
    return ingested_payloads(spark, table_path, quarantine_path)


def ingested_payloads(spark: SparkSession, table_path: str, quarantine_path: str, options: dict[str, str] | None = None) -> DataFrame:
    """The table that :func:`ingest_tile_payloads` maintains, without the handles held back in the quarantine."""
    table = spark.read.options(**(options or {})).schema(BLOB).parquet(table_path).select("data_handle", "payload", "payload_bytes", "uploaded_at")
    held_back = spark.read.schema(HELD).parquet(quarantine_path).select("data_handle").distinct()
    return table if held_back.isEmpty() else table.join(held_back, "data_handle", "left_anti")


def decode_segments_table(spark: SparkSession, listing: DataFrame, payloads: DataFrame, layers: DataFrame,
                          table_path: str, quarantine_path: str, work_path: str,
                          files_per_unit: int | None = None) -> DataFrame:
    """Decode every referenced road blob once into a flat table partitioned by layer and version.

    Stage one decodes the blob store in units of input files, each unit
    committed once; a restart skips committed units, so no blob is decoded
    twice across restarts. Stage two joins the decoded rows to the listing
    rows that reference them and rewrites the table in one atomic job. Blobs
    that are missing or undecodable go to the quarantine with the reason.
    """
    refs = listing.where(F.col("data_handle").isNotNull()) \
        .join(F.broadcast(road_layers(layers)), "layer", "left_semi") \
        .select("layer", "tile_id", "version", "data_handle").distinct()
    files = sorted(payloads.inputFiles())
    files_per_unit = files_per_unit or session.unit_size(len(files))
    for i in range(0, max(len(files), 1), files_per_unit):
        unit_path = f"{work_path.rstrip('/')}/unit={i // files_per_unit:06d}"
        if session.path_exists(spark, f"{unit_path}/_SUCCESS"):
            continue
        unit = spark.read.schema(schemas.PAYLOADS).parquet(*files[i:i + files_per_unit])
        blobs = unit.select("data_handle", "payload").dropDuplicates(["data_handle"])
        P.decode_column(blobs, kind="segments", fail=False).write.mode("overwrite").parquet(unit_path)
    decoded = spark.read.parquet(work_path).drop("unit").dropDuplicates(["data_handle"])
    joined = refs.join(decoded.withColumn("_found", F.lit(True)), "data_handle", "left")
    fault = P.fault_of(F.col("_found").isNotNull(), F.col("decode_error"))
    good = joined.where(fault.isNull()).select(
        "layer", "version", "tile_id", "data_handle", F.posexplode("segments").alias("seq", "s")) \
        .select("layer", "tile_id", "version", "data_handle", F.col("seq").cast("int").alias("seq"),
                "s.segment_id", "s.length", "s.road_class")
    # Rebalancing splits a version that holds most rows, such as the first one.
    good.hint("rebalance", "layer", "version").write.mode("overwrite").partitionBy("layer", "version") \
        .parquet(table_path)
    joined.where(fault.isNotNull()).select("layer", "tile_id", "version", "data_handle",
                                          fault.alias("reason")) \
        .write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(good.schema).parquet(table_path).select(*good.columns)


def _state_dirs(spark: SparkSession, table_path: str) -> list[tuple[int, int]]:
    """Committed state folders ``merged_through=<version>.<merge number>``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    merged = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("merged_through=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            version, number = name.split("=", 1)[1].split(".")
            merged.append((int(number), int(version)))
    return [(v, n) for n, v in sorted(merged)]


def snapshot_table_upsert(spark: SparkSession, listing: DataFrame, layer: str, target_version: int,
                          table_path: str) -> DataFrame:
    """Merge a layer's changes up to ``target_version`` into a stored snapshot table.

    The stored state keeps, per tile, the change with the greatest version
    applied so far, deletions included as tombstones. All changes up to the
    target are merged each time: a late row of a version merged before is
    applied if nothing newer has replaced it, and other rows change nothing.
    Each merge writes a new state folder
    ``merged_through=<version>.<merge number>`` (copy on write); the latest
    committed one is the table. Returns its live tiles: tile_id, version,
    data_handle.
    """
    done = _state_dirs(spark, table_path)
    schema = "tile_id string, version bigint, data_handle string, deleted boolean"
    # A state that was merged further cannot tell what a tile was before.
    usable = [(v, n) for v, n in done if v <= target_version]
    state = (spark.read.schema(schema).parquet("{}/merged_through={}.{}".format(table_path, *usable[-1])) if usable
             else spark.createDataFrame([], schema))
    changes = listing.where((F.col("layer") == F.lit(layer)) & (F.col("version") <= F.lit(target_version))) \
        .select("tile_id", "version", "data_handle", "deleted")
    merged = state.unionByName(changes).groupBy("tile_id").agg(
        F.max(F.struct("version", "deleted", "data_handle")).alias("s")) \
        .select("tile_id", "s.version", "s.data_handle", "s.deleted")
    number = max((n for _, n in done), default=-1) + 1
    out = f"{table_path}/merged_through={target_version}.{number}"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(schema).parquet(out).where(~F.col("deleted")).select("tile_id", "version", "data_handle")


def snapshot_segments_export(spark: SparkSession, listing: DataFrame, payloads: DataFrame,
                             layers: DataFrame, layer: str, version: int, parent_level: int,
                             export_root: str) -> DataFrame:
    """Write a layer version's live segments partitioned by ancestor tile, replacing any earlier export.

    Rows are range-partitioned by (parent_id, tile_id, seq) before the write,
    so each ancestor's rows land in few files while a very dense ancestor is
    still split over several tasks.
    """
    segs = TT.live_segments(listing, payloads, layer, version)
    with_parent = TT.with_parent(segs, layers, layer, parent_level).select(
        "parent_id", "tile_id", "seq", "segment_id", "length", "road_class")
    path = f"{export_root.rstrip('/')}/layer={layer}/version={version}"
    with_parent.repartitionByRange("parent_id", "tile_id", "seq") \
        .write.mode("overwrite").partitionBy("parent_id").parquet(path)
    return spark.read.option("basePath", path).parquet(path).select(
        F.col("parent_id").cast("string"), "tile_id", "seq", "segment_id", "length", "road_class")


def compact_catalog_history(spark: SparkSession, listing: DataFrame, payloads: DataFrame, oldest: int,
                            out: str) -> DataFrame:
    """Write a catalog to the new folder ``out`` whose history starts at version ``oldest``, and return its listing.

    Tiles live at ``oldest`` become rows of that version, and later changes
    stay as they are, so every snapshot from ``oldest`` on is the same as before.
    Its blob store has only the blobs that the new listing refers to, each
    once; handles without a blob are no fault. The given catalog stays as it is.
    """
    # Changes up to the oldest version fall together, and the latest of them wins.
    version = F.greatest(F.col("version"), F.lit(oldest)).cast("bigint")
    kept = listing.groupBy("layer", "tile_id", version.alias("kept")).agg(
        F.max(F.struct("version", "deleted", "data_handle", "checksum")).alias("s")) \
        .where((F.col("kept") > F.lit(oldest)) | ~F.col("s.deleted")) \
        .select("layer", "tile_id", F.col("kept").alias("version"), "s.data_handle", "s.deleted", "s.checksum")
    kept.write.parquet(f"{out}/tile_listing.parquet")
    written = spark.read.schema(kept.schema).parquet(f"{out}/tile_listing.parquet")
    # A semi join drops the few other blobs that a search for very many handles may leave.
    P.referenced_blobs(payloads, written).join(written.select("data_handle"), "data_handle", "left_semi").dropDuplicates(["data_handle"]) \
        .write.parquet(f"{out}/tile_payloads.parquet")
    return written
