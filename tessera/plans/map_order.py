"""A road layer stored in map order, so that jobs about a part of the map read that part only."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.functions.formatting import length_text
from tessera.operators import areas
from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.plans.blob_table import current_blob_table
from tessera.plans.tables import SMALL_PAGES
from tessera.sources.catalog import Catalog

log = logging.getLogger(__name__)

CHANGES = "tile bigint, tile_id string, version bigint, deleted boolean, data_handle string, payload binary"


def map_ordered_layer(spark: SparkSession, root: str, layer: str, base: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """All changes of ``layer`` with their payloads, in order of tile: tile, tile_id, version, deleted, data_handle, payload.

    ``tile`` is the id as a number, null for a text that is none. The table is stored
    once, in small pages, and again whenever the catalog's files have changed.
    ``options`` are those of its Parquet reader.
    """
    catalog = Catalog(spark, root)
    files = repr([session.stored_files(spark, catalog.path(name)) for name in ("tile_listing", "tile_payloads")])
    path = f"{base or session.stored_path(spark, 'map_order', root, layer)}/{hashlib.sha1(files.encode()).hexdigest()}"
    if not session.path_exists(spark, f"{path}/_SUCCESS"):
        changes = S.distinct_changes(catalog.listing().where(F.col("layer") == layer)).drop("layer")
        tiles = changes.select(F.col("tile_id").try_cast("long").alias("tile"), "tile_id", "version", "deleted", "data_handle")
        # A folder without the marker is what a stopped run of this job has left.
        P.fetch_payloads(tiles, catalog.payloads(), fail=False).drop("payload_bytes") \
            .repartitionByRange("tile", "version").sortWithinPartitions("tile", "version") \
            .write.mode("overwrite").options(**SMALL_PAGES).parquet(path)
    return spark.read.options(**(options or {})).schema(CHANGES).parquet(path)


def rectangle_total(changes: DataFrame, level: int, version: int, columns: tuple[int, int], rows: tuple[int, int]) -> DataFrame:
    """n_tiles, n_segments and total of the live tiles at ``version`` in a rectangle of tile columns and rows, ends included.

    ``changes`` is a layer in map order. Payloads outside the rectangle don't matter.
    """
    inside = changes.where(areas.in_rectangle(F.col("tile"), level, columns, rows))
    latest = inside.where(F.col("version") <= version).groupBy("tile_id").agg(F.max(F.struct("version", "deleted", "data_handle")).alias("s"))
    live = latest.where(~F.col("s.deleted")).select("tile_id", "s.data_handle")
    stored = inside.where("payload is not null").select("data_handle", "payload")
    return TT.layer_total(P.attach_summaries(live, stored))


def road_length_in_rectangle(spark: SparkSession, root: str, layer: str = "road-topology", version: int = 4,
                             columns: tuple[int, int] = (40, 1100), rows: tuple[int, int] = (3000, 9000)) -> DataFrame:
    """Total road length in a rectangle of the map, from the parts of the stored layer that may hold its tiles."""
    level = TT.layer_level(Catalog(spark, root).layers(), layer).first().tile_level
    return rectangle_total(map_ordered_layer(spark, root, layer), level, version, columns, rows)


def spatially_balanced_estimate(spark: SparkSession, root: str, layer: str = "road-topology", version: int = 4,
                                fraction: float = 0.001, seed: int | None = 42) -> DataFrame:
    """Tiles drawn evenly over the map, with their totals and weights; the estimate they give is logged."""
    drawn = areas.balanced_tile_totals(Catalog(spark, root).listing(), current_blob_table(spark, root), layer, version, fraction, seed)
    estimate = drawn.agg(F.sum(F.col("weight") * F.col("tile_total")).alias("estimate"))
    log.info("estimate of layer %s at version %d: %s", layer, version, estimate.select(length_text(F.col("estimate"), "m")).first()[0])
    return drawn
