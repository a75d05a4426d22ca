"""Parts of the map: rectangles, evenly spread samples, and comparisons area by area."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import areas
from tessera.operators import totals as TT
from tessera.plans import catalog_digests, map_order
from tessera.plans.blob_table import COUNTED

from builders import contents_of, encode, expected_snapshot, layers, listing, payloads, random_catalog
from test_second_runs import write_catalog

LEVEL = 4


def place(tile: int) -> tuple[int, int]:
    """Column and row of a level-4 tile."""
    return tuple(sum((tile >> 2 * i + first & 1) << i for i in range(LEVEL)) for first in (0, 1))


@pytest.mark.parametrize("columns, rows", [((0, 15), (0, 15)), ((3, 3), (7, 7)), ((1, 14), (5, 12)), ((0, 0), (0, 15)), ((9, 3), (0, 5)), ((-5, 99), (8, 99))])
def test_ranges_hold_exactly_the_rectangle(spark, columns, rows):
    tiles = spark.range(0, 1100).withColumnRenamed("id", "tile")
    found = {r.tile for r in tiles.where(areas.in_rectangle(F.col("tile"), LEVEL, columns, rows)).collect()}
    inside = lambda x, y: columns[0] <= x <= columns[1] and rows[0] <= y <= rows[1]
    assert found == {t for t in range(4**LEVEL, 2 * 4**LEVEL) if inside(*place(t))}


def test_ranges_stay_few_and_cover_large_rectangles():
    ranges = areas.id_ranges(14, (40, 1100), (3000, 9000))
    assert len(ranges) <= 4 * areas.RANGES and ranges == sorted(ranges)
    assert 1061 * 6001 <= sum(end - start + 1 for start, end in ranges) < 1.6 * 1061 * 6001


def test_rectangle_totals_add_up(spark, tmp_path):
    rows, blobs = random_catalog(5)
    contents = contents_of(blobs)
    blobs = blobs + [(r[3], encode([(1, 2.5, 1)])) for r in rows if r[3] and r[3] not in contents and r[1] != rows[0][1]]
    blobs = [b for b in blobs if b[0] in contents or b[1] == encode([(1, 2.5, 1)])]
    root = write_catalog(spark, str(tmp_path / "c"), rows, blobs)
    changes = map_order.map_ordered_layer(spark, root, "roads", str(tmp_path / "ordered"))
    contents = contents_of(blobs)
    live = {t: h for t, (_, h) in expected_snapshot(5, rows).items() if t != rows[0][1]}
    for columns, span in (((0, 7), (0, 15)), ((8, 15), (0, 15)), ((2, 9), (3, 11)), ((4, 4), (4, 4))):
        inside = [contents[h] for t, h in live.items() if columns[0] <= place(int(t))[0] <= columns[1] and span[0] <= place(int(t))[1] <= span[1]]
        got = map_order.rectangle_total(changes.where(F.col("tile_id") != rows[0][1]), LEVEL, 5, columns, span).first()
        assert tuple(got) == (len(inside), sum(map(len, inside)), sum(s[1] for own in inside for s in own))


def test_rectangle_reads_its_part_of_the_store(spark, tmp_path):
    rows = [("roads", str(t), 0, f"h{t}", False) for t in range(4**5, 2 * 4**5)]
    draw = random.Random(1)
    root = write_catalog(spark, str(tmp_path / "c"), rows, [(r[3], encode([(i, draw.random(), 1) for i in range(150)])) for r in rows])
    changes = map_order.map_ordered_layer(spark, root, "roads", str(tmp_path / "ordered"), COUNTED)

    def read(columns, rows):
        group = f"{columns}"
        spark.sparkContext.setJobGroup(group, "")
        total = map_order.rectangle_total(changes, 5, 0, columns, rows).first()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return total.n_tiles, session.bytes_read(spark, group)

    (part, few), (whole, all_bytes) = read((0, 7), (0, 7)), read((0, 31), (0, 31))
    assert (part, whole) == (64, 1024) and few < all_bytes / 3


@pytest.mark.parametrize("fraction", [0.05, 0.3, 1.0])
def test_every_area_gets_its_share_of_draws(spark, fraction):
    draw = random.Random(2)
    tiles = [t for t in range(4**LEVEL, 2 * 4**LEVEL) if draw.random() < 0.4]
    frame, total, found = spark.createDataFrame([(str(t),) for t in tiles], "tile_id string"), len(tiles), Counter()
    draws = -int(-total * fraction // 1)
    for seed in range(6):
        rows = areas.balanced_sample(frame, fraction, seed).collect()
        drawn = {int(r.tile_id) for r in rows}
        assert len(rows) == len(drawn) == draws and {r.weight for r in rows} == {total / draws}
        for k in range(LEVEL + 1):
            for area, n in Counter(t >> 2 * k for t in tiles).items():
                assert abs(sum(t >> 2 * k == area for t in drawn) - n * draws / total) < 1
        found.update(drawn)
    assert areas.balanced_sample(frame, fraction, 3).count() == draws
    assert fraction == 1.0 or len(found) > draws  # other seeds draw other tiles


def test_balanced_estimate_is_near_the_total(spark):
    rows, blobs = random_catalog(5, tiles=120)
    blobs = [(h, encode([(1, float(np.frombuffer(h.encode()[:4], "u4")[0] % 1000), 1)])) for h in {r[3] for r in rows} if h]
    lst, pay = listing(spark, rows), payloads(spark, blobs)
    exact = TT.tile_length_totals(lst, pay, "roads", 5).collect()
    total, squares, most = sum(r.tile_total for r in exact), sum(r.tile_total**2 for r in exact), max(r.tile_total for r in exact)
    for fraction in (0.1, 1.0):
        drawn = areas.balanced_tile_totals(lst, pay, "roads", 5, fraction, 7).collect()
        error, weight = abs(sum(r.weight * r.tile_total for r in drawn) - total), drawn[0].weight
        assert error <= (1e-6 if fraction == 1 else 4 * (weight * squares) ** 0.5 + 3 * weight * most)
    with pytest.raises(ValueError, match="empty sample"):
        areas.balanced_tile_totals(lst, pay, "absent", 5, 0.1, 7)


def test_comparison_finds_what_a_full_comparison_finds(spark, tmp_path):
    rows, _ = random_catalog(7, tiles=80)
    rows += [("other", f"name-{i}", 0, f"o{i}", False) for i in range(20)]
    other = [r for r in rows if random.Random(str(r[1:3])).random() > 0.1] + [("other", "new", 1, "x", False), ("roads", "300", 9, None, False)]
    wanted = set()
    for layer in ("roads", "other"):
        a, b = ({t: h for t, (_, h) in expected_snapshot(9, own, layer).items()} for own in (rows, other))
        wanted |= {(layer, t, "missing" if t not in b else "extra" if t not in a else "changed", a.get(t), b.get(t))
                   for t in a.keys() | b.keys() if t not in a or t not in b or a[t] != b[t]}
    one, two = listing(spark, rows), listing(spark, other)
    compare = lambda a, b, **k: {tuple(r) for r in catalog_digests.compare_catalogs(a, b, layers(spark).withColumn("tile_level", F.lit(4)), 9, **k).collect()}
    assert compare(one, two, out=str(tmp_path / "digests")) == wanted and wanted
    swap = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert compare(two, one) == {(layer, t, swap[d], b, a) for layer, t, d, a, b in wanted}
    assert compare(one, one.union(one.limit(9)).repartition(5)) == set()
    assert spark.read.parquet(str(tmp_path / "digests/copy/level-1")).count() == 5  # four areas of 64 tiles, and the other layer
