"""Compare two copies of a catalog by digests of map areas, so that equal areas are not looked into.

Each copy gets a tree of digests: the finest areas have up to 64 tiles, and each
next level joins up to 64 areas. A digest is the number of live tiles inside and two
hashes over them, which neither depend on order nor need the tiles together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session

STEP = 6  # bits of a tile id from one level of areas to the next
DIGEST = ["tiles", "first_hash", "second_hash"]


def live_tiles(listing: DataFrame, layers: DataFrame, version: int) -> DataFrame:
    """The live tiles of all layers at ``version``: layer, area, tile_id, data_handle, and the digest of the tile alone.

    ``area`` is the number of the finest area that holds the tile. A layer that is no
    quadtree is one area, and so is everything in one whose ids are no numbers.
    """
    latest = listing.where(F.col("version") <= version).groupBy("layer", "tile_id").agg(F.max(F.struct("version", "deleted", "data_handle")).alias("s"))
    quadtrees = layers.where("partitioning = 'quadtile'").select("layer", F.lit(True).alias("quadtree")).distinct()
    tiles = latest.where(~F.col("s.deleted")).join(F.broadcast(quadtrees), "layer", "left")
    area = F.when(F.col("quadtree"), F.shiftright(F.col("tile_id").try_cast("long"), STEP))
    hashes = [F.xxhash64(F.lit(i), "tile_id", F.coalesce(F.concat(F.lit("="), "s.data_handle"), F.lit(""))) for i in (1, 2)]
    return tiles.select("layer", F.coalesce(area, F.lit(0)).alias("area"), "tile_id", "s.data_handle",
                        F.lit(1).cast("long").alias("tiles"), hashes[0].alias("first_hash"), hashes[1].alias("second_hash"))


def write_digests(tiles: DataFrame, levels: int, path: str) -> None:
    """Store ``tiles`` and the digests of the areas around them, level by level, in the new folder ``path``."""
    tiles.write.parquet(f"{path}/level-0")
    for level in range(1, levels + 1):
        below = tiles.sparkSession.read.parquet(f"{path}/level-{level - 1}")
        area = F.col("area") if level == 1 else F.shiftright("area", STEP)
        below.groupBy("layer", area.alias("area")).agg(F.sum("tiles").alias("tiles"), F.bit_xor("first_hash").alias("first_hash"),
                                                       F.bit_xor("second_hash").alias("second_hash")).write.parquet(f"{path}/level-{level}")


def compare_catalogs(original: DataFrame, copy: DataFrame, layers: DataFrame, version: int, out: str | None = None) -> DataFrame:
    """Tiles that differ at ``version`` between two listings: layer, tile_id, difference, handle_original, handle_copy.

    ``difference`` is missing (live in the original only), extra (in the copy only) or
    changed. The digests of both are stored in the new folder ``out``. The comparison
    starts from the largest areas and goes on only inside those whose digests differ.
    """
    spark = original.sparkSession
    out = out or session.work_path(spark, "catalog_digests", unique=True)
    deepest = layers.agg(F.max("tile_level")).first()[0] or 0
    levels = 1 + (2 * deepest) // STEP
    for name, listing in (("original", original), ("copy", copy)):
        write_digests(live_tiles(listing, layers, version), levels, f"{out}/{name}")

    def both(level: int) -> tuple[DataFrame, DataFrame]:
        return tuple(spark.read.parquet(f"{out}/{name}/level-{level}") for name in ("original", "copy"))

    differing = None
    for level in range(levels, 0, -1):
        sides = both(level)
        if differing is not None:
            sides = tuple(side.withColumn("around", F.shiftright("area", STEP)).join(differing, ["layer", "around"], "left_semi") for side in sides)
        a, b = (side.select("layer", "area", F.struct(*DIGEST).alias(name)) for side, name in zip(sides, ("a", "b"), strict=True))
        differing = a.join(b, ["layer", "area"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("layer", F.col("area").alias("around"))
    a, b = (side.withColumnRenamed("area", "around").join(differing, ["layer", "around"], "left_semi")
            .select("layer", "tile_id", F.struct("data_handle").alias(name)) for side, name in zip(both(0), ("a", "b"), strict=True))
    difference = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return a.join(b, ["layer", "tile_id"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(
        "layer", "tile_id", difference.alias("difference"), F.col("a.data_handle").alias("handle_original"), F.col("b.data_handle").alias("handle_copy"))
