"""Data-quality reports over the change log and the blob store.

Catalog versions and layers are small dimension tables; they are broadcast to
the listing, which is never shuffled for them. Repeated listing and blob rows
are exact copies and are removed by hash aggregation on projected columns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions import tile_codec
from tessera.operators import payloads as P
from tessera.operators import snapshot as S


def next_commits(versions: DataFrame) -> DataFrame:
    """Per catalog version: its commit time and the next version's commit time.

    The window has one row per catalog version; a dimension of that size is
    fine in a single partition.
    """
    w = Window.orderBy("version")
    return versions.select("version", "committed_at",
                           F.lead("committed_at").over(w).alias("next_committed_at"))


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def _distinct_rows(listing: DataFrame) -> DataFrame:
    return listing.select("layer", "tile_id", "version", "data_handle", "deleted", "checksum",
                          "received_at").distinct()


def late_listing_rows(listing: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct changes received after the next version's commit, with lateness in hours.

    ``superseded`` is true when the same tile has a change of a greater
    version that was received before this one.
    """
    rows = _distinct_rows(listing)
    w = Window.partitionBy("layer", "tile_id").orderBy(F.col("version").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_first_newer", F.min("received_at").over(w))
    timed = rows.join(F.broadcast(next_commits(versions)), "version")
    late = timed.where(F.col("next_committed_at").isNotNull() &
                       (F.col("received_at") > F.col("next_committed_at")))
    hours = (F.unix_micros("received_at") - F.unix_micros("committed_at")) / F.lit(3_600_000_000.0)
    superseded = F.coalesce(F.col("_first_newer") < F.col("received_at"), F.lit(False))
    return late.select("layer", "tile_id", "version", "received_at",
                       hours.alias("lateness_hours"), superseded.alias("superseded"))


def commit_timeline(listing: DataFrame, versions: DataFrame) -> DataFrame:
    """Per catalog version: commit time, days since the parent, and on-time and late changes."""
    rows = listing.select("layer", "tile_id", "version", "received_at").distinct()
    commits = next_commits(versions)
    timed = rows.join(F.broadcast(commits.select("version", "next_committed_at")), "version")
    on_time = F.col("next_committed_at").isNull() | (F.col("received_at") <= F.col("next_committed_at"))
    per_version = timed.groupBy("version").agg(
        F.count(F.lit(1)).alias("changes"), F.count(F.when(on_time, True)).alias("on_time"),
        F.max("received_at").alias("last_received_at"))
    parents = versions.select(F.col("version").alias("parent_version"),
                              F.col("committed_at").alias("_parent_at"))
    base = versions.join(F.broadcast(parents), "parent_version", "left")
    days = (F.unix_micros("committed_at") - F.unix_micros("_parent_at")) / F.lit(86_400_000_000.0)
    out = base.join(per_version, "version", "left")
    changes = F.coalesce("changes", F.lit(0)).cast("bigint")
    on_time_n = F.coalesce("on_time", F.lit(0)).cast("bigint")
    return out.select("version", "committed_at", "processing", days.alias("days_since_parent"),
                      changes.alias("changes"), on_time_n.alias("on_time"),
                      (changes - on_time_n).alias("late"), "last_received_at")


def listing_quality_report(listing: DataFrame, versions: DataFrame) -> DataFrame:
    """Per layer: row counts, repeats, late rows, missing checksums, handle conflicts and reuse."""
    raw = listing.groupBy("layer").agg(F.count(F.lit(1)).alias("rows"))
    rows = _distinct_rows(listing)
    timed = rows.join(F.broadcast(next_commits(versions).select("version", "next_committed_at")),
                      "version", "left")
    late = F.col("next_committed_at").isNotNull() & (F.col("received_at") > F.col("next_committed_at"))
    conflict = (F.col("data_handle").isNull() & ~F.col("deleted")) | \
        (F.col("data_handle").isNotNull() & F.col("deleted"))
    per_layer = timed.groupBy("layer").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(late, True)).alias("late_rows"),
        F.count(F.when(~F.col("deleted") & F.col("checksum").isNull(), True)).alias("null_checksums"),
        F.count(F.when(conflict, True)).alias("handle_conflicts"))
    changes = rows.where(F.col("data_handle").isNotNull()) \
        .select("data_handle", "layer", "tile_id", "version").distinct()
    reused = changes.groupBy("data_handle").agg(
        F.count(F.lit(1)).alias("_changes"), F.collect_set("layer").alias("_layers")) \
        .where(F.col("_changes") >= 2)
    reused_per_layer = reused.select(F.explode("_layers").alias("layer")).groupBy("layer").agg(
        F.count(F.lit(1)).alias("reused_handles"))
    out = raw.join(per_layer, "layer", "left").join(reused_per_layer, "layer", "left")
    return out.select("layer", _zero_if_null("rows").alias("rows"), _zero_if_null("distinct_rows").alias("distinct_rows"),
                      (_zero_if_null("rows") - _zero_if_null("distinct_rows")).alias("repeated_rows"),
                      _zero_if_null("late_rows").alias("late_rows"), _zero_if_null("null_checksums").alias("null_checksums"),
                      _zero_if_null("handle_conflicts").alias("handle_conflicts"),
                      _zero_if_null("reused_handles").alias("reused_handles"))


def orphan_payloads(listing: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored blobs that no listing row of any layer or version references."""
    referenced = listing.where(F.col("data_handle").isNotNull()).select("data_handle")
    return P.blob_sizes(payloads).join(referenced, "data_handle", "left_anti") \
        .select("data_handle", "payload_bytes", "uploaded_at")


def blob_retention_candidates(listing: DataFrame, payloads: DataFrame, keep_from: int) -> DataFrame:
    """Stored blobs not live in any snapshot from version ``keep_from`` up to the latest.

    A change's handle is the live content of its tile for versions from its
    own version up to (not including) the tile's next change, so the last
    version it is live in follows from the next change's version alone.
    """
    changes = S.classified_changes(listing)
    latest = listing.agg(F.max("version").alias("_max_version"))
    live_until = F.coalesce(F.col("next_version") - 1, F.col("_max_version"))
    spans = S.attach_row(changes.where(~F.col("deleted") & F.col("data_handle").isNotNull()), latest) \
        .groupBy("data_handle").agg(F.max(F.least(live_until, F.col("_max_version"))).alias("last_version"))
    sizes = P.blob_sizes(payloads)
    joined = sizes.join(spans, "data_handle", "left")
    needed = F.coalesce(F.col("last_version") >= F.lit(keep_from), F.lit(False))
    return joined.where(~needed).select("data_handle", F.col("last_version").cast("bigint"), "payload_bytes")


def road_layers(layers: DataFrame) -> DataFrame:
    return layers.where(F.col("schema_name") == F.lit(schemas.ROAD_TILE_SCHEMA)).select("layer")


def storage_bytes_by_version(listing: DataFrame, payloads: DataFrame, layers: DataFrame) -> DataFrame:
    """Per road layer and listing version: bytes written, and bytes and tiles live in the snapshot.

    Live counts and bytes are running sums of per-change deltas (see
    :func:`tessera.operators.snapshot.state_deltas`); payloads are not decoded.
    """
    roads = road_layers(layers)
    rows = S.distinct_changes(listing.join(F.broadcast(roads), "layer", "left_semi"))
    sizes = P.blob_sizes(payloads).select("data_handle", "payload_bytes", F.lit(True).alias("_found"))
    joined = rows.join(sizes, "data_handle", "left")
    written = joined.where(F.col("_found").isNotNull()).groupBy("layer", "version").agg(
        F.count_distinct("data_handle").alias("blobs_written"),
        F.sum("payload_bytes").alias("bytes_written"))
    live = ~F.col("deleted")
    state = joined.select(
        "layer", "tile_id", "version", live.cast("long").alias("s_tiles"),
        F.when(live, F.coalesce("payload_bytes", F.lit(0))).otherwise(0).cast("long").alias("s_bytes"),
        (live & F.col("_found").isNull()).cast("long").alias("s_missing"))
    w = Window.partitionBy("layer", "tile_id").orderBy("version")
    names = ["s_tiles", "s_bytes", "s_missing"]
    deltas = state.select("layer", "version", *[
        (F.col(n) - F.coalesce(F.lag(n).over(w), F.lit(0))).alias(n) for n in names])
    per_version = deltas.groupBy("layer", "version").agg(*[F.sum(n).alias(n) for n in names])
    all_versions = listing.select("version").distinct()
    grid = S.layer_version_grid(roads, all_versions)
    running = S.running_by_version(per_version, grid, "layer", names)
    out = running.join(written, ["layer", "version"], "left")
    return out.select("layer", "version", _zero_if_null("blobs_written").alias("blobs_written"),
                      _zero_if_null("bytes_written").alias("bytes_written"), _zero_if_null("s_tiles").alias("live_tiles"),
                      _zero_if_null("s_bytes").alias("live_bytes"), _zero_if_null("s_missing").alias("missing_blobs"))


def validate_tile_payloads(listing: DataFrame, payloads: DataFrame, layers: DataFrame) -> DataFrame:
    """Referenced road blobs that are missing, undecodable or fail their SHA-1 checksum.

    One pass over the store decodes each blob and hashes it (SHA-1 runs in the
    JVM); only per-blob results are joined to the referencing listing rows.
    """
    roads = road_layers(layers)
    refs = listing.where(F.col("data_handle").isNotNull()) \
        .join(F.broadcast(roads), "layer", "left_semi") \
        .select("layer", "tile_id", "version", "data_handle", "checksum").distinct()
    hashed = payloads.select("data_handle", "payload", F.sha1("payload").alias("sha1"))
    decoded = P.decode_column(hashed, kind="summary", fail=False)
    per_blob = decoded.groupBy("data_handle").agg(
        F.max(F.col("decode_error").isNotNull().cast("int")).alias("_bad"),
        F.max("sha1").alias("sha1"), F.max(F.lit(True)).alias("_found"))
    joined = refs.join(per_blob, "data_handle", "left")
    reason = (F.when(F.col("_found").isNull(), "missing")
              .when(F.col("_bad") == 1, "undecodable")
              .when(F.col("checksum").isNotNull() & (F.col("checksum") != F.col("sha1")),
                    "checksum_mismatch"))
    return joined.select("layer", "tile_id", "version", "data_handle", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def unchanged_tile_rewrites(listing: DataFrame, payloads: DataFrame, layers: DataFrame) -> DataFrame:
    """Changes of road tiles whose new payload holds the same segments as the one before.

    Blobs are decoded where they are scanned, and a digest of each one's sorted
    segments stands for them in the joins. A change counts only if it and its
    tile's previous change both have a decodable payload.
    """
    decoded = P.decode_column(payloads.select("data_handle", "payload", F.length("payload").cast("int").alias("payload_bytes")),
                              kind="segments", fail=False).where(F.col("decode_error").isNull())
    content = F.sha2(F.to_json(F.struct(F.sort_array("segments").alias("s"))), 256)
    blobs = decoded.select("data_handle", "payload_bytes", content.alias("content")).distinct()
    order = Window.partitionBy("layer", "tile_id").orderBy("version")
    changes = listing.join(F.broadcast(road_layers(layers)), "layer", "left_semi") \
        .select("layer", "tile_id", "version", "data_handle", "deleted").distinct() \
        .withColumn("before", F.lag(F.struct("version", "data_handle", "deleted")).over(order)) \
        .where(~F.col("deleted") & ~F.col("before.deleted"))
    earlier = blobs.select(F.col("data_handle").alias("earlier_handle"), F.col("content").alias("earlier_content"))
    return changes.join(blobs, "data_handle") \
        .join(earlier, (F.col("before.data_handle") == F.col("earlier_handle")) & (F.col("content") == F.col("earlier_content"))) \
        .select("layer", "tile_id", "version", F.col("before.version").alias("previous_version"), "payload_bytes")


def layer_coverage_gaps(listing: DataFrame, layers: DataFrame, road_layer: str, version: int, area_level: int) -> DataFrame:
    """Areas with live road tiles in which another quadtile layer has no live tile at ``version``.

    An area is a tile of ``area_level``. Retired layers, layers of coarser tiles
    and tiles whose id does not fit their layer's level are left out.
    """
    dims = layers.where((F.col("partitioning") == "quadtile") & ~F.col("retired") & (F.col("tile_level") >= area_level)) \
        .select("layer", "tile_level")
    live = listing.where(F.col("version") <= version).join(F.broadcast(dims), "layer") \
        .groupBy("layer", "tile_level", "tile_id").agg(F.max(F.struct("version", "deleted")).alias("s")).where(~F.col("s.deleted"))
    tile, low = F.col("tile_id").try_cast("long"), F.expr("shiftleft(1L, 2 * tile_level)")
    area = F.expr(f"shiftright(try_cast(tile_id as bigint), 2 * (tile_level - {int(area_level)}))")
    areas = live.where(F.col("tile_id").rlike("^[1-9][0-9]*$") & (tile >= low) & (tile < 2 * low)) \
        .groupBy("layer", area.cast("string").alias("area_id")).agg(F.count(F.lit(1)).alias("road_tiles"))
    others = dims.where(F.col("layer") != road_layer).agg(F.collect_set("layer").alias("layers"))
    wanted = S.attach_row(areas.where(F.col("layer") == road_layer).drop("layer"), others) \
        .select("area_id", F.explode("layers").alias("layer"), "road_tiles")
    return wanted.join(areas.select("area_id", "layer"), ["area_id", "layer"], "left_anti")


def payload_field_inventory(listing: DataFrame, payloads: DataFrame, layers: DataFrame) -> DataFrame:
    """Which encoded fields the road payloads of each layer and version hold, to notice schema changes.

    Columns: layer, version, message (Tile or Segment), field_number,
    wire_type, n_payloads and n_occurrences. Missing and undecodable blobs are
    left out. Fields are counted where blobs are scanned, so that only a few
    numbers per blob are shuffled.
    """
    def count(batches):
        tile = tile_codec.road_tile_class()
        for batch in batches:
            rows = []
            for handle, payload in zip(batch.column("data_handle").to_pylist(), batch.column("payload").to_pylist()):
                try:
                    tile_codec.parse(tile, payload, handle)
                except tile_codec.TileDecodeError:
                    continue
                rows += [(handle, *field, n) for field, n in tile_codec.encoded_fields(payload).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(columns.names, row)) for row in rows], schema=columns)

    columns = pa.schema([("data_handle", pa.string()), ("message", pa.string()), ("field_number", pa.int32()),
                         ("wire_type", pa.int32()), ("n", pa.int64())])
    field = ["message", "field_number", "wire_type"]
    counted = payloads.select("data_handle", "payload").mapInArrow(
        count, "data_handle string, message string, field_number int, wire_type int, n bigint")
    per_blob = counted.groupBy("data_handle", *field).agg(F.max("n").alias("n"))
    written = listing.join(F.broadcast(road_layers(layers)), "layer", "left_semi").where(F.col("data_handle").isNotNull()) \
        .select("layer", "version", "data_handle").distinct()
    return written.join(per_blob, "data_handle").groupBy("layer", "version", *field).agg(
        F.count(F.lit(1)).alias("n_payloads"), F.sum("n").alias("n_occurrences"))
