"""Sampled estimates of a layer total: tiles drawn with replacement.

Each live tile i is drawn K_i ~ Poisson(f) times (hash draws, see
:mod:`tessera.functions.sampling`); y_i is its total length. The estimate is
``sum(K_i * y_i) / f``: unbiased, with variance ``sum(y_i^2) / f``. Draws are
made on the listing before any payload is read, and only the blobs of drawn
tiles are fetched and decoded.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import sampling
from tessera.operators import payloads as P
from tessera.operators import snapshot as S


def sample_tiles(tiles: DataFrame, fraction: float, seed: int | None = None,
                 key: str = "tile_id") -> DataFrame:
    """Rows of ``tiles`` drawn at least once, with their Poisson draw count ``draws``.

    The keep-predicate depends only on the key, so Catalyst moves it below the
    snapshot aggregation: undrawn tiles never reach the shuffle.
    """
    fraction = sampling.check_fraction(fraction)
    seed = sampling.resolve_seed(seed)
    kept = tiles.where(sampling.sampled_predicate(F.col(key), fraction, seed))
    return kept.withColumn("draws", sampling.draws_column(F.col(key), fraction, seed))


def sample_layer(listing: DataFrame, layer: str, version: int, fraction: float,
                 seed: int | None = None) -> DataFrame:
    """Drawn live tiles of a layer version: tile_id, data_handle, draws."""
    snap = S.layer_snapshot(listing, layer, version)
    return sample_tiles(snap, fraction, seed).select("tile_id", "data_handle", "draws")


def drawn_with_blobs(drawn: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``drawn``, and the blobs of its tiles. A small sample becomes a local table, so that the snapshot is built once."""
    rows = drawn.limit(P.MAX_FILTER_HANDLES + 1).collect()
    if len(rows) > P.MAX_FILTER_HANDLES:
        return drawn, P.referenced_blobs(payloads, drawn)
    handles = sorted({r.data_handle for r in rows if r.data_handle is not None})
    return drawn.sparkSession.createDataFrame(rows, drawn.schema), P.lookup_blobs(payloads, handles)


def drawn_tile_totals(drawn: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add payload_bytes, n_segments and tile_total to drawn tiles, reading only their blobs.

    A drawn tile whose blob is missing or undecodable fails the job.
    """
    drawn, blobs = drawn_with_blobs(drawn, payloads)
    return P.join_summaries(drawn, P.blob_summaries(blobs))


def _or_fail(holds: Column, message: str) -> Column:
    """A filter that keeps all rows or fails the job, whichever columns are read."""
    return F.when(holds, F.lit(True)).otherwise(F.raise_error(F.lit(message)))


def _not_empty(n_draws: str) -> Column:
    return _or_fail(F.coalesce(F.col(n_draws), F.lit(0)) > 0, "empty sample: no tile was drawn")


def horvitz_thompson(totals: DataFrame, fraction: float) -> DataFrame:
    """One row: n_tiles, n_draws, estimate, se, low, high from drawn tile totals.

    ``se = sqrt(sum K_i y_i^2) / f`` estimates the standard error from the same
    draws; low and high bound a 95% normal interval. An empty sample fails.
    """
    f = F.lit(float(fraction))
    agg = totals.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tiles"),
        F.sum("draws").cast("bigint").alias("n_draws"),
        F.sum(F.col("draws") * F.col("tile_total")).alias("_sum"),
        F.sum(F.col("draws") * F.col("tile_total") * F.col("tile_total")).alias("_sum2"))
    se = F.sqrt(F.col("_sum2")) / f
    return agg.where(_not_empty("n_draws")).select("n_tiles", "n_draws", (F.col("_sum") / f).alias("estimate"), se.alias("se")).select(
        "n_tiles", "n_draws", "estimate", "se",
        (F.col("estimate") - F.lit(1.96) * F.col("se")).alias("low"),
        (F.col("estimate") + F.lit(1.96) * F.col("se")).alias("high"))


def estimate_layer_total(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                         fraction: float = 0.001, seed: int | None = None) -> DataFrame:
    """One row: n_tiles, n_draws and estimate of the layer's total length."""
    drawn = sample_layer(listing, layer, version, fraction, seed)
    return horvitz_thompson(drawn_tile_totals(drawn, payloads), fraction).select(
        "n_tiles", "n_draws", "estimate")


def estimate_with_standard_error(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                                 fraction: float = 0.001, seed: int | None = None) -> DataFrame:
    """One row: n_tiles, n_draws, estimate, se and the 95% interval low, high."""
    drawn = sample_layer(listing, layer, version, fraction, seed)
    return horvitz_thompson(drawn_tile_totals(drawn, payloads), fraction)


def estimate_by_road_class(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                           fraction: float = 0.001, seed: int | None = None) -> DataFrame:
    """Per road class among drawn tiles: the estimated total length from one shared sample."""
    drawn, blobs = drawn_with_blobs(sample_layer(listing, layer, version, fraction, seed), payloads)
    f = F.lit(float(fraction))
    per_class = P.join_class_lengths(drawn, P.blob_class_lengths(blobs)).groupBy("road_class").agg(
        (F.sum(F.col("draws") * F.col("total_length")) / f).alias("estimate"))
    # The one-row draw count is evaluated even when no segment was drawn, so an
    # empty sample fails instead of returning no rows.
    check = drawn.agg(F.sum("draws").alias("_n_draws"))
    return check.where(_not_empty("_n_draws")).join(per_class, how="left").where("road_class is not null").select("road_class", "estimate")


def repeated_estimate_study(tile_totals: DataFrame, fraction: float = 0.001, runs: int = 200,
                            first_seed: int = 0) -> DataFrame:
    """Run the estimator with seeds first_seed .. first_seed+runs-1 over exact tile totals.

    One row: runs, exact_total, mean_estimate, sd_estimate, theoretical_se and
    empty_runs. Each tile's draws for every seed are computed where the tile
    lives; only per-seed sums are shuffled.
    """
    fraction = sampling.check_fraction(fraction)
    thresholds = sampling.poisson_thresholds(fraction)
    seeds = F.explode(F.sequence(F.lit(first_seed), F.lit(first_seed + runs - 1))).alias("seed")
    per_seed_rows = tile_totals.select("tile_id", "tile_total", seeds)
    h = F.conv(F.substring(F.md5(F.concat(F.col("seed").cast("string"), F.lit(":"), F.col("tile_id"))),
                           1, 13), 16, 10).cast("long")
    draws = sum(((h >= F.lit(t)).cast("int") for t in thresholds[1:]), (h >= F.lit(thresholds[0])).cast("int"))
    drawn = per_seed_rows.select("seed", "tile_total", draws.alias("draws")).where(F.col("draws") > 0)
    f = F.lit(fraction)
    per_seed = drawn.groupBy("seed").agg((F.sum(F.col("draws") * F.col("tile_total")) / f).alias("estimate"))
    spark = tile_totals.sparkSession
    all_seeds = spark.range(first_seed, first_seed + runs).withColumnRenamed("id", "seed")
    estimates = all_seeds.join(per_seed, "seed", "left").select(
        "seed", F.coalesce("estimate", F.lit(0.0)).alias("estimate"),
        F.col("estimate").isNull().alias("empty"))
    study = estimates.agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.avg("estimate").alias("mean_estimate"),
        F.stddev_samp("estimate").alias("sd_estimate"),
        F.sum(F.col("empty").cast("int")).cast("int").alias("empty_runs"))
    exact = tile_totals.agg(
        F.coalesce(F.sum("tile_total"), F.lit(0.0)).alias("exact_total"),
        F.sqrt(F.coalesce(F.sum(F.col("tile_total") * F.col("tile_total")), F.lit(0.0)) / f)
        .alias("theoretical_se"))
    return S.attach_row(study, exact).select(
        "runs", "exact_total", "mean_estimate", "sd_estimate", "theoretical_se", "empty_runs")


def adaptive_fraction_estimate(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                               initial_fraction: float = 0.001, target: float = 0.02,
                               seed: int | None = None) -> DataFrame:
    """Double the fraction round by round until se / estimate <= ``target``.

    Round r draws afresh at ``min(f0 * 2^r, 1)``; each round is one small job
    reading only that round's drawn blobs, and only its one-row result comes
    back to decide whether to stop. Returns rounds, fraction, estimate, se of
    the last round.
    """
    sampling.check_fraction(initial_fraction)
    base_seed = sampling.resolve_seed(seed)
    snap = S.layer_snapshot(listing, layer, version)
    for r in itertools.count():
        fraction = min(initial_fraction * 2 ** r, 1.0)
        drawn = sample_tiles(snap, fraction, base_seed * 1000 + r).select("tile_id", "data_handle", "draws")
        totals = drawn_tile_totals(drawn, payloads)
        agg = totals.agg(F.sum(F.col("draws") * F.col("tile_total")).alias("_sum"),
                         F.sum(F.col("draws") * F.col("tile_total") * F.col("tile_total")).alias("_sum2"))
        result = agg.select(
            F.lit(r + 1).cast("int").alias("rounds"), F.lit(fraction).alias("fraction"),
            (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.lit(fraction)).alias("estimate"),
            (F.sqrt(F.coalesce(F.col("_sum2"), F.lit(0.0))) / F.lit(fraction)).alias("se"))
        row = result.first()
        if fraction >= 1.0 or (row["estimate"] > 0 and row["se"] / row["estimate"] <= target):
            return listing.sparkSession.createDataFrame([row], result.schema)


def model_assisted_estimate(listing: DataFrame, payloads: DataFrame, layer: str, version: int,
                            fraction: float = 0.001, seed: int | None = None) -> DataFrame:
    """Regression estimate using payload size x_i, known for every live tile.

    Fits ``y = a + b x`` by least squares over the drawn tiles (weighted by
    draws), then adds the sampled residuals scaled by 1/f to the fitted total
    over all tiles. Payload sizes come from the blob store without decoding (an
    ingested store has them in a column of their own); only drawn blobs are decoded. One row: n_tiles, a, b, estimate.
    """
    fraction = sampling.check_fraction(fraction)
    seed = sampling.resolve_seed(seed)
    snap = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    population = snap.join(P.blob_sizes(payloads), "data_handle", "left").agg(
        F.count(F.lit(1)).alias("_n_all"), F.sum("payload_bytes").alias("_sum_x_all"))
    drawn_totals = drawn_tile_totals(sample_tiles(snap, fraction, seed), payloads)
    k, x, y = F.col("draws"), F.col("payload_bytes").cast("double"), F.col("tile_total")
    means = drawn_totals.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tiles"),
        F.sum(k).alias("_k"), (F.sum(k * x) / F.sum(k)).alias("_mx"), (F.sum(k * y) / F.sum(k)).alias("_my"),
        F.count_distinct(x).alias("_distinct_x"))
    centered = S.attach_row(drawn_totals, means).agg(
        F.sum(k * (x - F.col("_mx")) * (y - F.col("_my"))).alias("_sxy"),
        F.sum(k * (x - F.col("_mx")) * (x - F.col("_mx"))).alias("_sxx"))
    fit = S.attach_row(S.attach_row(means, centered), population)
    enough = _or_fail(F.col("_distinct_x") >= 2, "model-assisted estimate needs two distinct payload sizes among drawn tiles")
    fitted = fit.where(enough).select("n_tiles", "_k", "_mx", "_my", "_n_all", "_sum_x_all", (F.col("_sxy") / F.col("_sxx")).alias("b"))
    a = F.col("_my") - F.col("b") * F.col("_mx")
    with_a = fitted.withColumn("a", a)
    # Drawn residuals: sum K (y - a - b x) = K * (my - a - b * mx), from the means.
    resid = F.col("_k") * (F.col("_my") - F.col("a") - F.col("b") * F.col("_mx"))
    estimate = (F.col("_n_all") * F.col("a") + F.col("b") * F.col("_sum_x_all")
                + resid / F.lit(fraction))
    return with_a.select("n_tiles", "a", "b", estimate.alias("estimate"))
