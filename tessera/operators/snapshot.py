"""Snapshots of the change log and the history of tiles.

The listing is a change log: a tile's state at version V is its change row
with the greatest version <= V. Rows may repeat as exact copies and may arrive
late; neither matters here, because state is chosen by version, never by
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COLUMNS = ("layer", "tile_id", "version", "data_handle", "deleted")


def distinct_changes(listing: DataFrame, columns=CHANGE_COLUMNS) -> DataFrame:
    """Distinct change rows, projected to ``columns``.

    Copies are equal in every column, so a hash aggregate on the projected
    columns removes them without sorting the wide ``meta`` text.
    """
    return listing.select(*columns).distinct()


def latest_rows(listing: DataFrame, layer: str, version: int) -> DataFrame:
    """Per tile of ``layer``: its change row with the greatest version <= ``version``.

    Columns: tile_id, version, data_handle, deleted. Layer and version filters
    reach the Parquet scan; the per-tile maximum is a partial aggregation, so
    a tile with many changes sends one row per task to the shuffle.
    """
    rows = listing.where((F.col("layer") == F.lit(layer)) & (F.col("version") <= F.lit(version)))
    latest = rows.groupBy("tile_id").agg(
        F.max(F.struct("version", "deleted", "data_handle")).alias("s"))
    return latest.select("tile_id", "s.version", "s.data_handle", "s.deleted")


def layer_snapshot(listing: DataFrame, layer: str, version: int) -> DataFrame:
    """Live tiles of ``layer`` as of catalog ``version``: tile_id, version, data_handle.

    Deleted tiles are dropped only after the latest row is chosen, so a tile
    deleted and added back is live with its new handle.
    """
    return latest_rows(listing, layer, version).where(~F.col("deleted")).drop("deleted")


def version_as_of(versions: DataFrame, at) -> DataFrame:
    """One-row frame with the greatest catalog version committed at or before ``at``."""
    return versions.where(F.col("committed_at") <= F.lit(at).cast("timestamp")).agg(
        F.max("version").alias("version"))


def snapshot_as_of_time(listing: DataFrame, versions: DataFrame, layer: str, at) -> DataFrame:
    """Live tiles of ``layer`` as of the latest version committed at or before ``at``.

    The version is looked up first, in the small table of versions, so that it
    filters the scan of the listing. An instant before the first commit gives no rows.
    """
    pinned = version_as_of(versions, at).first().version
    return layer_snapshot(listing, layer, -1 if pinned is None else pinned)


def classified_changes(listing: DataFrame, layers: list[str] | None = None) -> DataFrame:
    """Distinct change rows with the kind of change and the previous row.

    Adds ``prev_version``, ``prev_deleted``, ``prev_handle``, ``next_version``
    and ``kind``: 'added' (no previous row), 'deleted', 'readded' (previous
    row was a deletion) or 'rewritten'. The window is partitioned by tile, so
    its groups hold one row per version of one tile.
    """
    rows = listing
    if layers is not None:
        rows = rows.where(F.col("layer").isin(layers))
    rows = distinct_changes(rows)
    w = Window.partitionBy("layer", "tile_id").orderBy("version")
    rows = (rows.withColumn("prev_version", F.lag("version").over(w))
            .withColumn("prev_deleted", F.lag("deleted").over(w))
            .withColumn("prev_handle", F.lag("data_handle").over(w))
            .withColumn("next_version", F.lead("version").over(w)))
    kind = (F.when(F.col("prev_version").isNull(), "added")
            .when(F.col("deleted"), "deleted")
            .when(F.col("prev_deleted"), "readded")
            .otherwise("rewritten"))
    return rows.withColumn("kind", kind)


def version_change_summary(listing: DataFrame) -> DataFrame:
    """Per layer and version: counts of tiles added, rewritten, deleted and added back."""
    changes = classified_changes(listing)
    counts = [F.count(F.when(F.col("kind") == k, True)).alias(k)
              for k in ("added", "rewritten", "deleted", "readded")]
    return changes.groupBy("layer", "version").agg(*counts)


def tile_change_history(listing: DataFrame, layer: str) -> DataFrame:
    """Per tile of ``layer``: its ordered history of (version, kind) changes."""
    changes = classified_changes(listing, [layer])
    history = changes.groupBy("tile_id").agg(
        F.array_sort(F.collect_list(F.struct("version", "kind"))).alias("history"))
    return history.select(
        "tile_id", "history", F.size("history").alias("n_changes"),
        (F.element_at("history", -1)["kind"] != "deleted").alias("live_at_latest"))


def state_deltas(changes: DataFrame) -> DataFrame:
    """Per change row: how it moves the tile between live, removed and absent.

    ``d_live`` and ``d_removed`` are -1, 0 or +1; summing them over all rows
    with version <= V gives the live and removed counts at V without building
    a snapshot per version.
    """
    before_live = (F.col("prev_version").isNotNull() & ~F.col("prev_deleted")).cast("int")
    before_removed = (F.col("prev_version").isNotNull() & F.col("prev_deleted")).cast("int")
    return changes.withColumn("d_live", (~F.col("deleted")).cast("int") - before_live) \
                  .withColumn("d_removed", F.col("deleted").cast("int") - before_removed)


def running_by_version(deltas: DataFrame, grid: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """Cumulative sums of per-(key, version) ``sums`` evaluated at every grid row.

    ``deltas`` and ``grid`` both have ``key`` and ``version``; the result has
    one row per grid row. Delta rows sort before a grid row of the same
    version, so a grid row sees every change at or below its version, also
    changes at versions that are not in the grid.
    """
    marked = deltas.select(key, "version", *sums, F.lit(0).alias("_grid")).unionByName(
        grid.select(key, "version", *[F.lit(0).cast(deltas.schema[s].dataType).alias(s) for s in sums],
                    F.lit(1).alias("_grid")))
    w = Window.partitionBy(key).orderBy("version", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    out = marked.select(key, "version", "_grid", *[F.sum(s).over(w).alias(s) for s in sums])
    return out.where(F.col("_grid") == 1).drop("_grid")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (an aggregate) to every row of ``df``."""
    return df.join(F.broadcast(one_row), how="inner")


def layer_version_grid(layers: DataFrame, versions: DataFrame) -> DataFrame:
    """Every layer paired with every catalog version.

    Both are small dimension tables; the versions are gathered into one array
    row, attached to each layer and exploded, so the grid has exactly
    layers x versions rows.
    """
    all_versions = versions.agg(F.array_sort(F.collect_set("version")).alias("_versions"))
    return attach_row(layers.select("layer").distinct(), all_versions).select(
        "layer", F.explode("_versions").alias("version"))


def live_tile_counts(listing: DataFrame, layers: DataFrame, versions: DataFrame) -> DataFrame:
    """Per layer of ``layers`` and version of ``versions``: live and removed tile counts."""
    deltas = state_deltas(classified_changes(listing)).groupBy("layer", "version").agg(
        F.sum("d_live").alias("live_tiles"), F.sum("d_removed").alias("removed_tiles"))
    grid = layer_version_grid(layers, versions)
    return running_by_version(deltas, grid, "layer", ["live_tiles", "removed_tiles"]).select(
        "layer", "version", F.coalesce("live_tiles", F.lit(0)).cast("bigint").alias("live_tiles"),
        F.coalesce("removed_tiles", F.lit(0)).cast("bigint").alias("removed_tiles"))


def tile_version_diff(listing: DataFrame, layer: str, version_a: int, version_b: int) -> DataFrame:
    """Tiles whose content differs between versions A < B: added, removed or rewritten.

    Both snapshots come from one pass over the rows of ``layer`` up to B: per
    tile, the latest row at or below A and the latest at or below B.
    """
    if not version_a < version_b:
        raise ValueError("version_a must be smaller than version_b")
    rows = listing.where((F.col("layer") == F.lit(layer)) & (F.col("version") <= F.lit(version_b)))
    state = F.struct("version", "deleted", "data_handle")
    per_tile = rows.groupBy("tile_id").agg(
        F.max(F.when(F.col("version") <= F.lit(version_a), state)).alias("a"),
        F.max(state).alias("b"))
    handle_a = F.when(~F.col("a.deleted"), F.col("a.data_handle"))
    handle_b = F.when(~F.col("b.deleted"), F.col("b.data_handle"))
    out = per_tile.select("tile_id", handle_a.alias("handle_a"), handle_b.alias("handle_b"))
    change = (F.when(F.col("handle_a").isNull(), "added")
              .when(F.col("handle_b").isNull(), "removed")
              .otherwise("rewritten"))
    differs = (F.col("handle_a").isNotNull() | F.col("handle_b").isNotNull()) & \
        ~F.col("handle_a").eqNullSafe(F.col("handle_b"))
    return out.where(differs).select("tile_id", change.alias("change"), "handle_a", "handle_b")


def tile_content_age(listing: DataFrame, versions: DataFrame, layer: str, version: int) -> DataFrame:
    """Per live tile: the version its content dates from, and its age in versions and days."""
    snap = layer_snapshot(listing, layer, version).withColumnRenamed("version", "since_version")
    commits = versions.select("version", "committed_at")
    pinned = commits.where(F.col("version") == F.lit(version)).agg(
        F.max("committed_at").alias("pinned_at"))
    since = commits.select(F.col("version").alias("since_version"), F.col("committed_at").alias("since_at"))
    out = attach_row(snap.join(F.broadcast(since), "since_version", "left"), pinned)
    days = (F.unix_micros(F.col("pinned_at")) - F.unix_micros(F.col("since_at"))) / F.lit(86_400_000_000.0)
    return out.select("tile_id", "since_version",
                      (F.lit(version) - F.col("since_version")).cast("bigint").alias("age_versions"),
                      days.alias("age_days"))
