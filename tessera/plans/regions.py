"""Roads by region: connected coverage on the map, and a layer published anew in tiles of even size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import areas
from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.operators.components import components
from tessera.sources.catalog import Catalog


def checked_tiles(tiles: DataFrame, level: int) -> DataFrame:
    """``tiles`` with their ids as numbers, in ``tile``; an id that is invalid for ``level`` fails the job."""
    tile = F.col("tile_id").try_cast("long")
    valid = F.coalesce(tile.between(4**level, 2 * 4**level - 1) & F.col("tile_id").rlike("^[1-9][0-9]*$"), F.lit(False))
    return tiles.withColumn("tile", F.when(valid, tile)).where(
        F.when(valid, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("invalid tile id "), "tile_id"))))


def touching_areas(roads: DataFrame, level: int) -> DataFrame:
    """Pairs (a, b) of areas in ``roads`` (area, a number of ``level``) that touch, corners included; each also with itself."""
    places = roads.select("area", areas.every_other_bit(F.col("area"), level, 0).alias("column"), areas.every_other_bit(F.col("area"), level, 1).alias("row"))
    # An area looks for the neighbours on one side only; those on the other side find it.
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ((0, 0), (1, 0), (-1, 1), (0, 1), (1, 1))])
    beside = places.select(F.col("area").alias("a"), "column", "row", F.explode(steps).alias("s")).select(
        "a", (F.col("column") + F.col("s.x")).alias("column"), (F.col("row") + F.col("s.y")).alias("row"))
    return beside.join(places, ["column", "row"]).select("a", F.col("area").alias("b"))


def road_regions(tile_totals: DataFrame, level: int, area_level: int) -> DataFrame:
    """The regions of touching areas with roads: region_id, n_areas, n_segments, total_length.

    ``tile_totals`` has tile_id, n_segments and tile_total of a layer of ``level``. A
    region's id is its least area id.
    """
    if area_level > level:
        raise ValueError(f"areas of level {area_level} are smaller than the tiles of level {level}")
    per_area = checked_tiles(tile_totals, level).where("n_segments > 0").groupBy(F.shiftright("tile", 2 * (level - area_level)).alias("area")).agg(
        F.sum("n_segments").alias("n_segments"), F.sum("tile_total").alias("total_length"))
    regions = components(touching_areas(per_area, area_level)).withColumnRenamed("node", "area")
    return per_area.join(regions, "area").groupBy(F.col("label").cast("string").alias("region_id")).agg(
        F.count("*").alias("n_areas"), F.sum("n_segments").cast("long").alias("n_segments"), F.sum("total_length").alias("total_length"))


def contiguous_road_regions(spark: SparkSession, root: str, layer: str = "road-topology", version: int = 4, area_level: int = 10) -> DataFrame:
    """Separate regions of connected road coverage, with the road length of each."""
    catalog = Catalog(spark, root)
    totals = TT.tile_length_totals(catalog.listing(), catalog.payloads(), layer, version)
    return road_regions(totals, TT.layer_level(catalog.layers(), layer).first().tile_level, area_level)


def even_areas(tile_totals: DataFrame, level: int, most: int) -> DataFrame:
    """``tile_totals`` with ``area``: the largest area around each tile whose tiles together hold at most ``most`` segments.

    A tile that alone holds more is an area of its own.
    """
    tiles = checked_tiles(tile_totals, level)
    around = tiles.select("tile", "n_segments", F.explode(F.sequence(F.lit(1), F.lit(level))).alias("k")).withColumn(
        "area", F.expr("shiftright(tile, 2 * k)"))
    light = around.groupBy("area").agg(F.sum("n_segments").alias("n")).where(F.col("n") <= most).select("area")
    # Ids of larger areas are smaller numbers.
    merged = around.join(light, "area").groupBy("tile").agg(F.min("area").alias("area"))
    return tiles.join(merged, "tile", "left").withColumn("area", F.coalesce("area", "tile"))


def evenly_sized_road_layer(spark: SparkSession, root: str, layer: str = "road-topology", version: int = 4, most: int = 1000,
                            out: str | None = None) -> DataFrame:
    """Write ``layer`` anew to the new folder ``out`` in tiles of up to ``most`` segments, merging sparse neighbours, and return it.

    Columns: tile_id, n_source_tiles, n_segments, total_length, payload. Messages put one
    after the other are a message with the entries of all, so payloads are merged
    without decoding them. A job that fails leaves no table.
    """
    catalog, out = Catalog(spark, root), out or session.work_path(spark, "even_tiles", unique=True)
    tiles = S.layer_snapshot(catalog.listing(), layer, version).select("tile_id", "data_handle")
    totals = P.attach_summaries(tiles, catalog.payloads())
    placed = even_areas(totals, TT.layer_level(catalog.layers(), layer).first().tile_level, most)
    fetched = P.fetch_payloads(placed.drop("payload_bytes"), catalog.payloads())
    # Empty tiles may be many, but add no bytes.
    parts = F.collect_list(F.when(F.col("payload_bytes") > 0, F.col("payload")))
    merged = fetched.groupBy(F.col("area").cast("string").alias("tile_id")).agg(
        F.count("*").alias("n_source_tiles"), F.sum("n_segments").cast("long").alias("n_segments"), F.sum("tile_total").alias("total_length"),
        F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("payload"))
    merged.write.parquet(out)
    return spark.read.schema(merged.schema).parquet(out)
