"""Tables over all versions of a road layer: the history of its segments, and its tiles' lengths as a layer of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.plans.tables import append_new
from tessera.sources.catalog import Catalog

ENTRY = ["tile_id", "segment_id", "length", "road_class"]
SAME_TOTAL = 1e-6  # meters by which equal totals may differ


def layer_changes(listing: DataFrame, layer: str) -> DataFrame:
    """Distinct changes of ``layer``: tile_id, version, data_handle, deleted, and the tile's next_version (null for its last)."""
    changes = S.distinct_changes(listing.where(F.col("layer") == layer)).drop("layer")
    return changes.withColumn("next_version", F.lead("version").over(Window.partitionBy("tile_id").orderBy("version")))


def unbroken(intervals: Column) -> Column:
    """``intervals`` (version, next_version), in order, with those joined that follow each other without a gap."""
    def add(runs: Column, interval: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["version"].alias("version"), interval["next_version"].alias("next_version"))
        follows = (F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["next_version"] == interval["version"])
        return F.when(follows, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(interval)))

    return F.aggregate(intervals, F.expr("cast(array() as array<struct<version: bigint, next_version: bigint>>)"), add)


def segment_history(contents: DataFrame) -> DataFrame:
    """Since when and until when each segment's values held: tile_id, segment_id, length, road_class, valid_from, valid_until.

    ``contents`` has the decoded segments of each tile from ``version`` until
    ``next_version`` (null: to this day). Entries repeated within a tile count once, and
    a rewrite that keeps an entry does not end its run. Groups hold one interval
    for each rewrite of one tile, whatever the size of tile and layer.
    """
    entries = contents.select("tile_id", "version", "next_version", F.explode("segments").alias("s")).select(*ENTRY[:1], "s.*", "version", "next_version")
    runs = entries.groupBy(*ENTRY).agg(unbroken(F.array_sort(F.collect_set(F.struct("version", "next_version")))).alias("runs"))
    return runs.select(*ENTRY, F.explode("runs").alias("r")).select(
        *ENTRY, F.col("r.version").alias("valid_from"), F.col("r.next_version").alias("valid_until"))


def segment_history_table(spark: SparkSession, root: str, layer: str = "road-topology", out: str | None = None) -> DataFrame:
    """Write the history of all segments of ``layer`` to the new folder ``out``, and return it.

    ``out`` gets three tables: ``contents`` (each change's decoded segments), ``history``,
    and ``quarantine`` with the contents of live tiles that could not be read and why.
    """
    catalog, out = Catalog(spark, root), out or session.work_path(spark, "segment_history", unique=True)
    live = layer_changes(catalog.listing(), layer).where(~F.col("deleted")).drop("deleted")
    fetched = P.fetch_payloads(live, catalog.payloads(), fail=False).drop("payload_bytes")
    decoded = P.decode_column(fetched, fail=False)
    decoded.write.parquet(f"{out}/contents")
    contents = spark.read.schema(decoded.schema).parquet(f"{out}/contents")
    contents.where("decode_error is not null").select("tile_id", "version", "data_handle", F.col("decode_error").alias("reason")) \
        .write.parquet(f"{out}/quarantine")
    history = segment_history(contents.where("decode_error is null"))
    history.write.parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history")


def tile_length_changes(listing: DataFrame, payloads: DataFrame, layer: str) -> DataFrame:
    """One row for each tile and version at which its length or segment count changed.

    Columns: tile_id, version, deleted, n_segments, tile_total. A tile that is live but
    unreadable has null numbers. The last row of a tile up to a version tells its state there.
    """
    changes = S.distinct_changes(listing.where(F.col("layer") == layer)).drop("layer")
    state = F.struct(F.col("deleted"), F.when(~F.col("deleted"), F.col("n_segments")).alias("n_segments"),
                     F.when(~F.col("deleted"), F.col("tile_total")).alias("tile_total"))
    rows = P.attach_summaries(changes, payloads, fail=False).select("tile_id", "version", state.alias("new"))
    old = F.lag("new").over(Window.partitionBy("tile_id").orderBy("version"))
    rows = rows.withColumn("old", old)
    was_absent = F.coalesce(F.col("old.deleted"), F.lit(True))
    near = F.coalesce(F.abs(F.col("new.tile_total") - F.col("old.tile_total")) <= SAME_TOTAL, F.lit(False))
    same = (was_absent == F.col("new.deleted")) & F.col("new.n_segments").eqNullSafe(F.col("old.n_segments")) & \
        (near | F.col("new.tile_total").eqNullSafe(F.col("old.tile_total")))
    return rows.where(~same).select("tile_id", "version", "new.*")


def derived_tile_length_layer(spark: SparkSession, root: str, layer: str = "road-topology", table: str | None = None) -> DataFrame:
    """Publish the tile lengths of ``layer`` as a layer of their own, partitioned by version, and return it.

    Rows published before stay as they are; a later run adds those of new versions only.
    """
    catalog, path = Catalog(spark, root), table or session.stored_path(spark, "tile_lengths", root, layer)
    changes = tile_length_changes(catalog.listing(), catalog.payloads(), layer)
    append_new(spark, changes, path, ["tile_id", "version"], partition_by=["version"])
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def length_change_by_source(listing: DataFrame, payloads: DataFrame, layer: str) -> DataFrame:
    """Per data source named in the editors' notes: its changes, and the road length that they added and removed.

    Columns: source (null where a note names none), n_changes, unreadable_changes,
    length_gained and length_lost, both positive. An unreadable change leaves the
    tile's length as it was, and a deletion leaves none.
    """
    named = r"(?:^|;)source=([^;]*)"
    source = F.when(F.col("meta").rlike(named), F.regexp_extract("meta", named, 1))
    changes = listing.where(F.col("layer") == layer).select("tile_id", "version", "data_handle", "deleted", source.alias("source")).distinct()
    rows = P.attach_summaries(changes, payloads, fail=False)
    in_order = Window.partitionBy("tile_id").orderBy("version")
    after = F.coalesce(F.last(F.when(F.col("deleted"), F.lit(0.0)).otherwise(F.col("tile_total")), ignorenulls=True).over(in_order), F.lit(0.0))
    rows = rows.withColumn("after", after)
    change = F.col("after") - F.coalesce(F.lag("after").over(in_order), F.lit(0.0))
    return rows.withColumn("change", change).groupBy("source").agg(
        F.count("*").alias("n_changes"), F.count(F.when(~F.col("deleted") & F.col("fault").isNotNull(), 1)).alias("unreadable_changes"),
        F.sum(F.when(F.col("change") >= SAME_TOTAL, F.col("change")).otherwise(0.0)).alias("length_gained"),
        F.sum(F.when(F.col("change") <= -SAME_TOTAL, -F.col("change")).otherwise(0.0)).alias("length_lost"))


def length_changes_of_sources(spark: SparkSession, root: str, layer: str = "road-topology") -> DataFrame:
    """Road length gained and lost per data source over all versions of ``layer``."""
    catalog = Catalog(spark, root)
    return length_change_by_source(catalog.listing(), catalog.payloads(), layer)
