"""Quadtree areas: parts of the map as ranges of tile ids, and samples that are spread evenly over it.

The id of a tile of level L is 4^L + z, where z interleaves the bits of the tile's
column and row. So the tiles of any quadtree area have ids without a gap.
"""

from __future__ import annotations

import math
import random
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera import session
from tessera.functions import sampling
from tessera.operators import estimation as E
from tessera.operators import snapshot as S

RANGES = 64  # id ranges that a rectangle is split into at most, roughly


def id_ranges(level: int, columns: tuple[int, int], rows: tuple[int, int]) -> list[tuple[int, int]]:
    """Ranges of tile ids, ends included, that together hold all tiles of a rectangle and few others.

    Areas that lie across an edge are split until there are about RANGES of them.
    """
    def overlap(column: int, row: int, size: int) -> int:
        """0 if the area is outside, 2 if it is inside, 1 if it is neither."""
        if column > columns[1] or column + size <= columns[0] or row > rows[1] or row + size <= rows[0]:
            return 0
        return 1 + (columns[0] <= column and column + size - 1 <= columns[1] and rows[0] <= row and row + size - 1 <= rows[1])

    inside, across = [], [(0, 0, 0)]  # (z, column, row) of areas, those across an edge all of one size
    size = 1 << level
    while across and size > 1 and len(inside) + len(across) < RANGES:
        if overlap(*across[0][1:], size) == 2:
            break  # the whole map
        size //= 2
        parts = [(z + q * size * size, column + q % 2 * size, row + q // 2 * size) for z, column, row in across for q in range(4)]
        inside += [(z, size) for z, column, row in parts if overlap(column, row, size) == 2]
        across = [part for part in parts if overlap(*part[1:], size) == 1]
    joined: list[list[int]] = []
    for z, own in sorted(inside + [(z, size) for z, column, row in across if overlap(column, row, size)]):
        start, end = 4**level + z, 4**level + z + own * own - 1
        if joined and joined[-1][1] == start - 1:
            joined[-1][1] = end
        else:
            joined.append([start, end])
    return [(start, end) for start, end in joined]


def every_other_bit(value: Column, level: int, first: int) -> Column:
    """The number made of bits ``first``, ``first`` + 2, ... of ``value``: 0 for a tile's column, 1 for its row."""
    bits = [F.shiftleft(F.shiftright(value, 2 * i + first).bitwiseAND(1), i) for i in range(level)]
    return sum(bits[1:], bits[0]) if bits else F.lit(0)


def in_rectangle(tile: Column, level: int, columns: tuple[int, int], rows: tuple[int, int]) -> Column:
    """Whether the tile id (a number) is valid for ``level`` and lies in the rectangle.

    The ranges reach a Parquet scan as filters, which skip the parts of a table ordered by tile.
    """
    near = F.lit(False)
    for start, end in id_ranges(level, columns, rows):
        near = near | tile.between(start, end)
    return near & every_other_bit(tile, level, 0).between(*columns) & every_other_bit(tile, level, 1).between(*rows)


def ranked(df: DataFrame, order: str) -> DataFrame:
    """``df`` with each row's place, from 0, by the column ``order``, as ``place``.

    Rows are sorted in ranges, one a task, and stored; only each range's size is brought together.
    """
    path = session.work_path(df.sparkSession, "ranked", unique=True)
    ranges = df.repartitionByRange(order).sortWithinPartitions(order).select(
        *df.columns, F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at"))
    ranges.write.parquet(path)
    stored = df.sparkSession.read.schema(ranges.schema).parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return stored.join(before, "_range").select(*df.columns, (F.col("_at") + F.col("_before")).alias("place"))


def balanced_sample(tiles: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Draw ``fraction`` of ``tiles`` (tile_id, ...), rounded up, so that every quadtree area gets its share, and add ``weight``.

    The four parts of every area are put in a random order. Evenly spaced draws along
    the resulting order of all tiles take each tile with the same chance, and
    from each area its share of the draws, rounded up or down. No tile is an error.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"sampling fraction must be above 0 and at most 1, got {fraction!r}")
    seed = sampling.resolve_seed(seed)
    # An area's tiles share the hashes of all areas around it, so they stay together.
    order = F.expr(f"transform(sequence(31, 0, -1), k -> xxhash64({seed}L, shiftright(try_cast(tile_id as bigint), 2 * k)))")
    placed = ranked(tiles.withColumn("_order", order), "_order").drop("_order")
    total = placed.count()
    if not total:
        raise ValueError("empty sample: no tile was drawn")
    draws = math.ceil(Decimal(repr(float(fraction))) * total)
    start = random.Random(seed).randrange(total)
    # Draw j falls on the place that holds (j * total + start) / draws. Whole numbers keep this exact.
    before = [f"((place + {i}) * {draws} - {start} + {total - 1}) div {total}" for i in (0, 1)]
    return placed.where(f"{before[1]} > {before[0]}").drop("place").withColumn("weight", F.lit(total / draws))


def balanced_tile_totals(listing: DataFrame, payloads: DataFrame, layer: str, version: int, fraction: float = 0.001,
                         seed: int | None = None) -> DataFrame:
    """Drawn tiles with their totals and weights: tile_id, tile_total, weight. The sum of weight * tile_total estimates the layer's total."""
    tiles = S.layer_snapshot(listing, layer, version).select("tile_id", "data_handle")
    return E.drawn_tile_totals(balanced_sample(tiles, fraction, seed), payloads).select("tile_id", "tile_total", "weight")
