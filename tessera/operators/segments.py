"""Segment-level checks and counts over the live tiles of a road layer version.

All of these start from :func:`tessera.operators.totals.live_segments`: one
row per segment entry, decoded from live blobs only. Aggregations by segment
id use partial aggregation, so a segment id shared by very many tiles is
combined on the map side before its group is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.operators.totals import live_segments

MAX_LENGTH = 50_000.0


def duplicate_segments_within_tile(listing: DataFrame, payloads: DataFrame, layer: str,
                                   version: int) -> DataFrame:
    """Per (tile_id, segment_id) stored more than once in its tile: copies and whether identical."""
    segs = live_segments(listing, payloads, layer, version)
    value = F.struct("length", "road_class")
    grouped = segs.groupBy("tile_id", "segment_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return grouped.where(F.col("copies") >= 2).select(
        "tile_id", "segment_id", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))


def segments_in_several_tiles(listing: DataFrame, payloads: DataFrame, layer: str,
                              version: int) -> DataFrame:
    """Segment ids found in two or more live tiles, with the sorted list of those tiles."""
    tiles = live_segments(listing, payloads, layer, version, fields=("segment_id",)).groupBy("segment_id").agg(
        F.sort_array(F.collect_set("tile_id")).alias("tile_ids"))
    return tiles.where(F.size("tile_ids") >= 2).select("segment_id", F.size("tile_ids").alias("n_tiles"), "tile_ids")


def segment_length_anomalies(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                             max_length: float = MAX_LENGTH) -> DataFrame:
    """Segment entries whose length is not finite, non-positive or above ``max_length``."""
    segs = live_segments(listing, payloads, layer, version, fields=("segment_id", "length"))
    length = F.col("length")
    not_finite = F.isnan(length) | (F.abs(length) == F.lit(float("inf")))
    issue = (F.when(not_finite, "not_finite")
             .when(length <= 0, "non_positive")
             .when(length > F.lit(float(max_length)), "too_long"))
    return segs.select("tile_id", "seq", "segment_id", "length", issue.alias("issue")) \
        .where(F.col("issue").isNotNull())


def distinct_segment_count(listing: DataFrame, payloads: DataFrame, layer: str, version: int) -> DataFrame:
    """One row: n_entries, n_distinct segment ids and n_repeated ids (two or more entries)."""
    segs = live_segments(listing, payloads, layer, version, fields=("segment_id",))
    per_id = segs.groupBy("segment_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_entries"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.count(F.when(F.col("n") >= 2, True)).cast("bigint").alias("n_repeated"))


def approx_distinct_segments(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                             rsd: float = 0.01) -> DataFrame:
    """One row: approx_distinct, a HyperLogLog++ count of distinct segment ids (one pass)."""
    segs = live_segments(listing, payloads, layer, version, fields=("segment_id",))
    return segs.agg(F.approx_count_distinct("segment_id", rsd).cast("bigint").alias("approx_distinct"))


def approx_tile_length_quantiles(tile_totals: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999),
                                 accuracy: int = 10_000) -> DataFrame:
    """Per probability p: a tile total whose rank lies within 1/accuracy of p (one pass)."""
    probs = [float(p) for p in probabilities]
    values = tile_totals.agg(
        F.percentile_approx("tile_total", probs, accuracy).alias("_values"))
    return values.select(F.posexplode("_values").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), "value")


def segment_version_diff(listing: DataFrame, payloads: DataFrame, layer: str, version_a: int,
                         version_b: int) -> DataFrame:
    """Segments added, removed or changed in summed length between versions A < B.

    Live tiles of both snapshots are gathered with a side marker, so every
    blob is fetched and decoded once even when it is live at both versions.
    Sums are compared as exact decimals, so a segment whose entries merely
    moved or were reordered is not reported.
    """
    if not version_a < version_b:
        raise ValueError("version_a must be smaller than version_b")
    snap_a = S.layer_snapshot(listing, layer, version_a).select("tile_id", "data_handle", F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
    snap_b = S.layer_snapshot(listing, layer, version_b).select("tile_id", "data_handle", F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    tiles = snap_a.unionByName(snap_b).groupBy("tile_id", "data_handle").agg(
        F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    decoded = P.decode_tiles(tiles, payloads, fields=("segment_id", "length"), fail=True)
    segs = decoded.select("in_a", "in_b", F.explode("segments").alias("s")).select(
        "in_a", "in_b", "s.segment_id", "s.length")
    exact = F.col("length").try_cast("decimal(38,6)")
    per_id = segs.groupBy("segment_id").agg(
        F.max("in_a").alias("_has_a"), F.max("in_b").alias("_has_b"),
        F.sum(F.when(F.col("in_a"), F.col("length"))).alias("length_a"),
        F.sum(F.when(F.col("in_b"), F.col("length"))).alias("length_b"),
        F.sum(F.when(F.col("in_a"), exact)).alias("_exact_a"),
        F.sum(F.when(F.col("in_b"), exact)).alias("_exact_b"))
    change = (F.when(~F.col("_has_a"), "added").when(~F.col("_has_b"), "removed")
              .when(~F.col("_exact_a").eqNullSafe(F.col("_exact_b")) |
                    (F.col("_exact_a").isNull() & ~F.col("length_a").eqNullSafe(F.col("length_b"))),
                    "changed"))
    return per_id.select("segment_id", change.alias("change"),
                         F.when(F.col("_has_a"), F.col("length_a")).alias("length_a"),
                         F.when(F.col("_has_b"), F.col("length_b")).alias("length_b")) \
        .where(F.col("change").isNotNull())
