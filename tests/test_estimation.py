"""Sampled estimates: empty samples, weights and unbiasedness."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import estimation as E
from tessera.operators import totals as TT

from builders import BLOBS, ROWS, listing, payloads


def test_repeated_draw_counts_twice(spark):
    totals = spark.createDataFrame([("a", 2, 3.75)], "tile_id string, draws int, tile_total double")
    row = E.horvitz_thompson(totals, 0.5).first()
    assert row.estimate == 15.0 and row.n_draws == 2
    assert row.high - row.low == pytest.approx(3.92 * row.se)


def test_empty_sample_fails(spark):
    empty = spark.createDataFrame([], "tile_id string, draws int, tile_total double")
    with pytest.raises(Exception, match="empty sample"):
        E.horvitz_thompson(empty, 0.001).collect()


def test_empty_sample_fails_by_road_class(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    with pytest.raises(Exception, match="empty sample"):
        E.estimate_by_road_class(lst, pay, "roads", 4, fraction=1e-9, seed=1).collect()


def test_only_drawn_payloads_are_read(spark):
    # Every undrawn tile gets a corrupt payload (made up for the test); the
    # estimate must still succeed.
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    drawn = {r.data_handle for r in E.sample_layer(lst, "roads", 4, 0.5, seed=11).collect()}
    assert drawn
    corrupt = [(h, p if h in drawn else b"\x0a\xff") for h, p in BLOBS]
    row = E.estimate_layer_total(lst, payloads(spark, corrupt), "roads", 4, 0.5, seed=11).first()
    assert row.n_tiles == len(drawn)


def test_mean_of_many_estimates_is_the_total(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    totals = TT.tile_length_totals(lst, pay, "roads", 4)
    study = E.repeated_estimate_study(totals, fraction=0.5, runs=400).first()
    assert study.runs == 400
    assert abs(study.mean_estimate - study.exact_total) <= 4 * study.theoretical_se / math.sqrt(400)


def test_class_estimates_add_up(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    per_class = E.estimate_by_road_class(lst, pay, "roads", 4, 2.0, seed=5).agg(F.sum("estimate")).first()[0]
    whole = E.estimate_layer_total(lst, pay, "roads", 4, 2.0, seed=5).first().estimate
    assert per_class == pytest.approx(whole)
