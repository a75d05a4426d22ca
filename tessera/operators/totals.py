"""Exact totals of road length over a layer snapshot, and their breakdowns.

Whole-layer totals use :func:`tessera.operators.payloads.attach_summaries`:
blobs are decoded where they are scanned and only per-blob numbers are
shuffled; breakdowns by road class do the same with sums per blob and class.
Jobs that need individual segments fetch and decode only the live blobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import payloads as P
from tessera.operators import snapshot as S


def tile_length_totals(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                       fail: bool = True) -> DataFrame:
    """Per live tile: tile_id, data_handle, payload_bytes, n_segments and tile_total.

    Empty tiles give 0 and 0.0. With ``fail`` a live tile whose blob is missing
    or undecodable fails the job; otherwise its numbers are null and ``fault``
    tells why.
    """
    snap = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    return P.attach_summaries(snap, payloads, fail=fail)


def layer_total(tile_totals: DataFrame) -> DataFrame:
    """One row: n_tiles, n_segments and total over ``tile_totals``; 0, 0, 0.0 when empty."""
    return tile_totals.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tiles"),
        F.coalesce(F.sum("n_segments"), F.lit(0)).cast("bigint").alias("n_segments"),
        F.coalesce(F.sum("tile_total"), F.lit(0.0)).cast("double").alias("total"))


def exact_layer_total(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """Exact total segment length of ``layer`` at ``version``, decoding every live tile."""
    return layer_total(tile_length_totals(listing, payloads, layer, version))


def live_segments(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                  fields=P.ROAD_FIELDS) -> DataFrame:
    """One row per segment entry of the live tiles: tile_id, data_handle, seq and ``fields``.

    Only live blobs are fetched and decoded; a missing or undecodable blob
    fails the job. Empty tiles give no rows.
    """
    snap = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    decoded = P.decode_tiles(snap, payloads, fields=fields, fail=True)
    return P.explode_segments(decoded, keep=("tile_id", "data_handle"))


def tile_class_lengths(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """Per live tile and road class in it: tile_id, road_class, n_segments and total_length.

    A missing or undecodable blob fails the job. Empty tiles give no rows.
    """
    snap = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    return P.attach_class_lengths(snap, payloads).drop("data_handle")


def length_by_road_class(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """Per road class: n_segments, total_length and share of the layer total."""
    per_class = tile_class_lengths(listing, payloads, layer, version).groupBy("road_class").agg(
        F.sum("n_segments").alias("n_segments"), F.sum("total_length").alias("total_length"))
    # At most one row per road class, so a window over all rows is tiny.
    whole = F.sum("total_length").over(Window.partitionBy(F.lit(1)))
    return per_class.select("road_class", "n_segments", "total_length",
                            F.when(whole != 0, F.col("total_length") / whole).alias("share"))


def layer_level(layers: DataFrame, layer: str) -> DataFrame:
    """One-row frame with the quadtree level of ``layer`` (a dimension lookup)."""
    return layers.where(F.col("layer") == F.lit(layer)).agg(F.max("tile_level").alias("tile_level"))


def with_parent(df: DataFrame, layers: DataFrame, layer: str, parent_level: int) -> DataFrame:
    """Add ``parent_id``: the tile's ancestor at ``parent_level`` as decimal text."""
    level = layer_level(layers, layer)
    joined = S.attach_row(df, level)
    shift = (F.col("tile_level") - F.lit(parent_level)) * 2
    checked = F.when(shift >= 0, shift).otherwise(
        F.raise_error(F.lit(f"ancestor level {parent_level} is deeper than the layer's tiles")))
    with_num = joined.withColumn("_tile_num", F.col("tile_id").try_cast("long")) \
        .withColumn("_shift", checked.cast("int"))
    parent = F.expr("shiftright(_tile_num, _shift)")
    return with_num.withColumn("parent_id", parent.cast("string")).drop("tile_level", "_tile_num", "_shift")


def parent_tile_rollup(listing: DataFrame, payloads: DataFrame, layers: DataFrame, layer: str,
                       version: int, parent_level: int) -> DataFrame:
    """Per ancestor tile at ``parent_level``: live tiles, segment entries and total length."""
    totals = tile_length_totals(listing, payloads, layer, version)
    return with_parent(totals, layers, layer, parent_level).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.sum("n_segments").cast("bigint").alias("n_segments"),
        F.sum("tile_total").alias("total_length"))


def road_class_mix_by_parent_tile(listing: DataFrame, payloads: DataFrame, layers: DataFrame,
                                  layer: str, version: int, parent_level: int) -> DataFrame:
    """Per ancestor tile and road class: total length and its share of the ancestor's length."""
    per_tile = tile_class_lengths(listing, payloads, layer, version)
    mixed = with_parent(per_tile, layers, layer, parent_level).groupBy("parent_id", "road_class").agg(
        F.sum("total_length").alias("total_length"))
    # A window per ancestor holds at most one row per road class.
    whole = F.sum("total_length").over(Window.partitionBy("parent_id"))
    return mixed.select("parent_id", "road_class", "total_length",
                        F.when(whole != 0, F.col("total_length") / whole).alias("share"))


def top_tiles_by_length(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                        k: int = 100) -> DataFrame:
    """The ``k`` live tiles with the greatest total; ties by tile_id. Columns: rank, tile_id, ..."""
    totals = tile_length_totals(listing, payloads, layer, version)
    order = [F.col("tile_total").desc(), F.col("tile_id").asc()]
    # Each task keeps its own top k; only k rows per task reach the final sort.
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "tile_id", "n_segments", "tile_total")


def decade_bucket(value) -> F.Column:
    """0 for values below 1 (and negatives); b >= 1 for 10^(b-1) <= value < 10^b."""
    v = F.col(value) if isinstance(value, str) else value
    guess = (F.floor(F.log10(F.greatest(v, F.lit(1.0)))) + 1).cast("int")
    fixed = (F.when(F.pow(F.lit(10.0), guess - 1) > v, guess - 1)
             .when(F.pow(F.lit(10.0), guess) <= v, guess + 1)
             .otherwise(guess))
    return F.when(v < 1, F.lit(0)).otherwise(fixed)


def tile_length_histogram(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """Per decade of tile total: bucket, its lower bound, live tile count and length."""
    totals = tile_length_totals(listing, payloads, layer, version)
    hist = totals.groupBy(decade_bucket("tile_total").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_tiles"), F.sum("tile_total").alias("total_length"))
    lower = F.when(F.col("bucket") > 0, F.pow(F.lit(10.0), F.col("bucket") - 1))
    return hist.select("bucket", lower.alias("lower"), "n_tiles", "total_length")


def empty_live_tiles(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """Live tiles whose payload holds no segment entry: tile_id, data_handle."""
    totals = tile_length_totals(listing, payloads, layer, version)
    return totals.where(F.col("n_segments") == 0).select("tile_id", "data_handle")


def generalized_vs_detailed_totals(listing: DataFrame, payloads: DataFrame, version: int,
                                   ratio: float = 0.5, detailed: str = "road-topology",
                                   generalized: str = "road-topology-generalized",
                                   level_gap: int = 3) -> DataFrame:
    """Per generalized-level area: detailed and generalized totals, flagged when they disagree.

    A detailed tile's area is its id divided by 4^level_gap (64 for levels 14
    and 11). Both layers' blobs are summarized in one pass over the store.
    """
    tiles = [S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle", F.lit(layer).alias("layer"))
             for layer in (detailed, generalized)]
    totals = P.attach_summaries(tiles[0].union(tiles[1]), payloads)
    area = F.floor(F.col("tile_id").try_cast("long") / F.lit(4 ** level_gap)).cast("long").cast("string")
    det = totals.where(F.col("layer") == detailed).groupBy(area.alias("area_id")).agg(F.sum("tile_total").alias("detailed_total"))
    gen = totals.where(F.col("layer") == generalized).select(F.col("tile_id").alias("area_id"),
                                     F.col("tile_total").alias("generalized_total"))
    both = det.join(gen, "area_id", "full")
    d = F.coalesce(F.col("detailed_total"), F.lit(0.0))
    g = F.col("generalized_total")
    flagged = (g.isNull() | (d == 0) |
               (F.when(d != 0, g / d) < F.lit(ratio)) | (F.when(d != 0, g / d) > F.lit(1.0 / ratio)))
    return both.select("area_id", d.alias("detailed_total"), g.alias("generalized_total"),
                       F.coalesce(flagged, F.lit(True)).alias("flagged"))


def totals_at_versions(listing: DataFrame, payloads: DataFrame, versions: DataFrame,
                       layer: str) -> DataFrame:
    """Exact totals of ``layer`` at each version in ``versions``, from one pass over its changes.

    Each distinct change row carries the state it gives its tile (live or not,
    and the blob's numbers); the difference from the tile's previous state is
    a delta, and running sums of the deltas over versions give every
    snapshot's totals without materializing a snapshot per version.
    Columns: version, n_tiles, empty_tiles, bad_tiles (live tiles whose blob
    is missing or undecodable), n_segments and total (both over good tiles).
    """
    changes = S.distinct_changes(listing.where(F.col("layer") == F.lit(layer)))
    joined = P.attach_summaries(changes, payloads, fail=False)
    live = ~F.col("deleted")
    good = live & F.col("fault").isNull()
    state = joined.select(
        "tile_id", "version",
        live.cast("long").alias("s_tiles"),
        (good & (F.col("n_segments") == 0)).cast("long").alias("s_empty"),
        (live & F.col("fault").isNotNull()).cast("long").alias("s_bad"),
        F.when(good, F.col("n_segments")).otherwise(0).cast("long").alias("s_segments"),
        F.when(good, F.col("tile_total")).otherwise(0.0).alias("s_total"))
    w = Window.partitionBy("tile_id").orderBy("version")
    names = ["s_tiles", "s_empty", "s_bad", "s_segments", "s_total"]
    deltas = state.select("version", *[(F.col(n) - F.coalesce(F.lag(n).over(w), F.lit(0)).cast(
        state.schema[n].dataType)).alias(n) for n in names])
    per_version = deltas.groupBy("version").agg(*[F.sum(n).alias(n) for n in names]) \
        .withColumn("layer", F.lit(layer))
    grid = versions.select("version").withColumn("layer", F.lit(layer))
    running = S.running_by_version(per_version, grid, "layer", names)
    return running.select(
        "version",
        F.coalesce("s_tiles", F.lit(0)).cast("bigint").alias("n_tiles"),
        F.coalesce("s_empty", F.lit(0)).cast("bigint").alias("empty_tiles"),
        F.coalesce("s_bad", F.lit(0)).cast("bigint").alias("bad_tiles"),
        F.coalesce("s_segments", F.lit(0)).cast("bigint").alias("n_segments"),
        F.coalesce("s_total", F.lit(0.0)).cast("double").alias("total"))


def layer_totals_by_version(listing: DataFrame, payloads: DataFrame, versions: DataFrame,
                            layer: str) -> DataFrame:
    """Exact totals of ``layer`` at every catalog version, flagging unreadable tiles.

    A version whose live tiles include unreadable ones reports them in
    ``bad_tiles`` and gets null n_segments and total instead of failing.
    """
    totals = totals_at_versions(listing, payloads, versions, layer)
    out = totals.join(F.broadcast(versions.select("version", "committed_at")), "version")
    ok = F.col("bad_tiles") == 0
    return out.select("version", "committed_at", "n_tiles", "bad_tiles",
                      F.when(ok, F.col("n_segments")).alias("n_segments"),
                      F.when(ok, F.col("total")).alias("total"))


def tile_length_delta(listing: DataFrame, payloads: DataFrame, layer: str, version_a: int,
                      version_b: int) -> DataFrame:
    """Per tile changed between A < B: its total at A and at B and the difference.

    Only the blobs named by the diff are looked up; a tile's A and B handles
    become two rows, are joined to the blob summaries once, and are folded
    back per tile.
    """
    diff = S.tile_version_diff(listing, layer, version_a, version_b)
    sides = diff.select("tile_id", "change", F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("handle_a").alias("data_handle")),
        F.struct(F.lit("b").alias("side"), F.col("handle_b").alias("data_handle")))).alias("x")) \
        .select("tile_id", "change", "x.side", "x.data_handle").where(F.col("data_handle").isNotNull())
    per_tile = P.attach_summaries(sides, payloads).groupBy("tile_id", "change").agg(
        F.max(F.when(F.col("side") == "a", F.col("tile_total"))).alias("total_a"),
        F.max(F.when(F.col("side") == "b", F.col("tile_total"))).alias("total_b"))
    delta = F.coalesce(F.col("total_b"), F.lit(0.0)) - F.coalesce(F.col("total_a"), F.lit(0.0))
    return per_tile.select("tile_id", "change", "total_a", "total_b", delta.alias("delta"))
