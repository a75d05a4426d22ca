"""Hash-based Poisson draws."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import sampling
from tessera.operators import estimation as E


def test_thresholds_for_one_in_a_thousand():
    assert sampling.poisson_thresholds(0.001) == [4499098278792527, 4503597377071319, 4503599626620459]


@pytest.mark.parametrize("bad", [0, -1.0, float("nan"), float("inf"), "x"])
def test_bad_fraction(bad):
    with pytest.raises(ValueError):
        sampling.check_fraction(bad)


def test_hash_matches_md5(spark):
    row = spark.range(1).select(sampling.uniform_hash(F.lit("0"), 42).alias("h")).first()
    assert row["h"] == int(hashlib.md5(b"42:0").hexdigest()[:13], 16) == 2974756567391433


def test_draws_do_not_depend_on_partitioning(spark):
    tiles = spark.range(5000).select(F.col("id").cast("string").alias("tile_id"))
    a = E.sample_tiles(tiles, 0.3, seed=7).collect()
    b = E.sample_tiles(tiles.repartition(13), 0.3, seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_draws_follow_the_poisson_law(spark):
    n, f = 20000, 0.7
    tiles = spark.range(n).select(F.col("id").cast("string").alias("tile_id"))
    drawn = E.sample_tiles(tiles, f, seed=3)
    stats = drawn.agg(F.count(F.lit(1)).alias("kept"), F.sum("draws").alias("draws")).first()
    p = 1 - math.exp(-f)
    assert abs(stats["kept"] - n * p) <= 4 * math.sqrt(n * p) + 1
    assert abs(stats["draws"] - n * f) <= 4 * math.sqrt(n * f) + 1
