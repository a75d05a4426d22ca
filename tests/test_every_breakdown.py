"""Breakdowns, comparisons and exports of a layer against plain loops over a made-up catalog."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import estimation as E
from tessera.operators import quality as Q
from tessera.operators import segments as G
from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.plans import regions, tables
from tessera.plans.config import JobConfig

from builders import T0, contents_of, encode, expected_snapshot, layers, listing, payloads, random_catalog, versions
from test_second_runs import write_catalog

LEVEL, VERSION = 4, 5


class Plain:
    """A layer whose blobs can all be read, as Spark tables and as plain values."""

    def __init__(self, spark, seed=11):
        self.rows, blobs = random_catalog(seed, tiles=60)
        contents = contents_of(blobs)
        self.blobs = {r[3]: contents.get(r[3], [(int(r[1]), 3.5, 2)]) for r in self.rows if r[3]}
        self.encoded = {h: encode(s) for h, s in self.blobs.items()}
        self.listing, self.payloads = listing(spark, self.rows), payloads(spark, [*self.encoded.items()] * 2)
        self.layers = layers(spark).withColumn("tile_level", F.when(F.col("layer") == "roads", LEVEL))

    def live(self, version=VERSION):
        """{tile: its segments} at a version."""
        return {t: self.blobs[h] for t, (_, h) in expected_snapshot(version, self.rows).items()}


@pytest.fixture(scope="module")
def roads(spark):
    return Plain(spark)


def total(segments):
    return sum(s[1] for s in segments)


def test_snapshot_as_of_time(spark, roads):
    at = lambda days: {r.tile_id: (r.version, r.data_handle) for r in S.snapshot_as_of_time(roads.listing, versions(spark), "roads", T0 + dt.timedelta(days=days)).collect()}
    assert at(28 * 3 + 5) == expected_snapshot(3, roads.rows) and at(28) == expected_snapshot(1, roads.rows) and at(-1) == {}


def test_classes_and_decades(roads):
    mix, decades = defaultdict(float), defaultdict(lambda: [0, 0.0])
    for tile, segments in roads.live().items():
        for _, length, road_class in segments:
            mix[str(int(tile) >> 4), road_class] += length
        decade = 0 if total(segments) < 1 else len(str(int(total(segments))))
        decades[decade][0] += 1
        decades[decade][1] += total(segments)
    got = {(r.parent_id, r.road_class): (r.total_length, r.share) for r in
           TT.road_class_mix_by_parent_tile(roads.listing, roads.payloads, roads.layers, "roads", VERSION, 2).collect()}
    assert {k: v[0] for k, v in got.items()} == pytest.approx(dict(mix))
    whole = {p: sum(x for (q, _), x in mix.items() if q == p) for p, _ in mix}
    assert all(share is None if whole[p] == 0 else math.isclose(share, mix[p, c] / whole[p]) for (p, c), (_, share) in got.items())
    found = {r.bucket: [r.n_tiles, r.total_length] for r in TT.tile_length_histogram(roads.listing, roads.payloads, "roads", VERSION).collect()}
    assert found == {k: pytest.approx(v) for k, v in decades.items()}


def test_detailed_against_generalized(spark, roads):
    detailed = defaultdict(float)
    for tile, segments in roads.live().items():
        detailed[str(int(tile) // 4)] += total(segments)
    areas = sorted(detailed)
    general = {a: x for a, x in zip(areas, [f * detailed[a] for a, f in zip(areas, [1.0, 0.4, 3.0] * 20, strict=False)], strict=False)} | {"127": 5.0}
    general.pop(areas[0])
    extra = listing(spark, [("general", a, 0, f"g{a}", False) for a in general])
    blobs = payloads(spark, [(f"g{a}", encode([(1, x, 1)])) for a, x in general.items()])
    rows = TT.generalized_vs_detailed_totals(roads.listing.union(extra), roads.payloads.union(blobs), VERSION, 0.5, "roads", "general", 1).collect()
    assert {r.area_id for r in rows} == detailed.keys() | general.keys()
    for r in rows:
        d, g = detailed.get(r.area_id, 0.0), general.get(r.area_id)
        assert r.detailed_total == pytest.approx(d) and r.generalized_total == g
        assert r.flagged == (g is None or d == 0 or not 0.5 <= g / d <= 2)


def test_segment_checks(spark):
    odd = {"a": [(1, -1.0, 1), (2, 0.0, 1), (3, float("nan"), 1), (4, 60_000.0, 1), (5, 7.0, 1)], "b": [(5, 7.0, 1), (5, 7.0, 1), (6, float("inf"), 1)], "c": []}
    lst, pay = listing(spark, [("roads", t, 0, t, False) for t in odd]), payloads(spark, [(t, encode(s)) for t, s in odd.items()])
    issues = {(r.tile_id, r.seq): r.issue for r in G.segment_length_anomalies(lst, pay, "roads", 0).collect()}
    assert issues == {("a", 0): "non_positive", ("a", 1): "non_positive", ("a", 2): "not_finite", ("a", 3): "too_long", ("b", 2): "not_finite"}
    assert [tuple(r) for r in G.segments_in_several_tiles(lst, pay, "roads", 0).collect()] == [(5, 2, ["a", "b"])]


def test_approximate_figures(roads):
    live = roads.live()
    ids = {s[0] for own in live.values() for s in own}
    assert abs(G.approx_distinct_segments(roads.listing, roads.payloads, "roads", VERSION).first().approx_distinct - len(ids)) <= max(1, 0.05 * len(ids))
    sizes = sorted(map(total, live.values()))
    for r in G.approx_tile_length_quantiles(TT.tile_length_totals(roads.listing, roads.payloads, "roads", VERSION)).collect():
        assert r.value == sizes[max(0, math.ceil(r.p * len(sizes)) - 1)]


def test_differences_between_versions(roads):
    a, b = (expected_snapshot(v, roads.rows) for v in (2, VERSION))
    deltas = {t: (total(roads.blobs[a[t][1]]) if t in a else None, total(roads.blobs[b[t][1]]) if t in b else None) for t in a.keys() | b.keys() if a.get(t) != b.get(t)}
    got = {r.tile_id: (r.total_a, r.total_b) for r in TT.tile_length_delta(roads.listing, roads.payloads, "roads", 2, VERSION).collect()}
    assert got == deltas
    lengths = [defaultdict(float), defaultdict(float)]
    for side, version in enumerate((2, VERSION)):
        for own in roads.live(version).values():
            for segment, length, _ in own:
                lengths[side][segment] += length
    wanted = {s: (lengths[0].get(s), lengths[1].get(s)) for s in lengths[0].keys() | lengths[1].keys() if lengths[0].get(s) != lengths[1].get(s)}
    found = {r.segment_id: (r.length_a, r.length_b) for r in G.segment_version_diff(roads.listing, roads.payloads, "roads", 2, VERSION).collect()}
    assert found == wanted


def test_content_age(spark, roads):
    got = {r.tile_id: (r.since_version, r.age_versions, r.age_days) for r in S.tile_content_age(roads.listing, versions(spark), "roads", VERSION).collect()}
    assert got == {t: (v, VERSION - v, 28.0 * (VERSION - v)) for t, (v, _) in expected_snapshot(VERSION, roads.rows).items()}


def test_storage(spark, roads):
    needed = {h for v in range(VERSION, 8) for _, h in expected_snapshot(v, roads.rows).values()}
    dropped = {r.data_handle for r in Q.blob_retention_candidates(roads.listing, roads.payloads, VERSION).collect()}
    assert dropped == roads.blobs.keys() - needed
    size = lambda handles: sum(len(roads.encoded[h]) for h in handles)
    for r in Q.storage_bytes_by_version(roads.listing, roads.payloads, roads.layers).collect():
        assert r.layer == "roads"
        assert r.bytes_written == size({x[3] for x in roads.rows if x[3] and x[2] == r.version})
        assert r.live_bytes == size({h for _, h in expected_snapshot(r.version, roads.rows).values()})


def test_segments_export(spark, roads, tmp_path):
    rows = tables.snapshot_segments_export(spark, roads.listing, roads.payloads, roads.layers, "roads", VERSION, 2, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == sorted((str(int(t) >> 4), t, i, *s) for t, own in roads.live().items() for i, s in enumerate(own))


def test_other_estimates(roads):
    exact = sum(map(total, roads.live().values()))
    adaptive = E.adaptive_fraction_estimate(roads.listing, roads.payloads, "roads", VERSION, 0.1, 0.2, 3).first()
    assert adaptive.fraction == 1.0 or adaptive.se / adaptive.estimate <= 0.2
    assert abs(adaptive.estimate - exact) <= 5 * adaptive.se
    drawn = {r.tile_id: r.draws for r in E.sample_layer(roads.listing, "roads", VERSION, 0.5, 5).collect()}
    live = {t: (len(roads.encoded[h]), total(roads.blobs[h])) for t, (_, h) in expected_snapshot(VERSION, roads.rows).items()}
    k = sum(drawn.values())
    mx, my = (sum(n * live[t][i] for t, n in drawn.items()) / k for i in (0, 1))
    b = sum(n * (live[t][0] - mx) * (live[t][1] - my) for t, n in drawn.items()) / sum(n * (live[t][0] - mx) ** 2 for t, n in drawn.items())
    a = my - b * mx
    estimate = sum(a + b * x for x, _ in live.values()) + sum(n * (live[t][1] - a - b * live[t][0]) for t, n in drawn.items()) / 0.5
    row = E.model_assisted_estimate(roads.listing, roads.payloads, "roads", VERSION, 0.5, 5).first()
    assert tuple(row) == pytest.approx((len(drawn), a, b, estimate))


def test_regions_of_touching_areas(spark, roads):
    totals = TT.tile_length_totals(roads.listing, roads.payloads, "roads", VERSION)
    place = lambda area: tuple(sum((area >> 2 * i + first & 1) << i for i in range(3)) for first in (0, 1))
    areas = defaultdict(lambda: [0, 0.0])
    for tile, own in roads.live().items():
        if own:
            areas[int(tile) // 4][0] += len(own)
            areas[int(tile) // 4][1] += total(own)
    expected, left = {}, set(areas)
    while left:
        region, todo = set(), {min(left)}
        while todo:
            region |= todo
            todo = {b for b in left - region if any(max(abs(p - q) for p, q in zip(place(a), place(b), strict=True)) <= 1 for a in todo)}
        left -= region
        expected[str(min(region))] = (len(region), sum(areas[a][0] for a in region), pytest.approx(sum(areas[a][1] for a in region)))
    assert len(expected) > 1
    assert {r.region_id: tuple(r)[1:] for r in regions.road_regions(totals, LEVEL, 3).collect()} == expected
    with pytest.raises(Exception, match="invalid tile id"):
        regions.road_regions(totals.withColumn("tile_id", F.concat("tile_id", F.lit("9"))), LEVEL, 3).count()


def test_even_tiles(spark, roads, tmp_path):
    root = write_catalog(spark, str(tmp_path / "c"), roads.rows, [*roads.encoded.items()])
    roads.layers.write.mode("overwrite").parquet(f"{root}/map_layers.parquet")
    live, expected = roads.live(), defaultdict(list)
    for tile, own in live.items():
        around = [int(tile) >> 2 * k for k in range(LEVEL + 1)]
        held = [sum(len(s) for t, s in live.items() if int(t) >> 2 * k == area) for k, area in enumerate(around)]
        expected[max([(k, a) for k, (a, n) in enumerate(zip(around, held, strict=True)) if n <= 7] or [(0, int(tile))])[1]].append(own)
    got = regions.evenly_sized_road_layer(spark, root, "roads", VERSION, 7, str(tmp_path / "out")).collect()
    assert {r.tile_id for r in got} == {str(a) for a in expected}
    for r in got:
        own = [s for part in expected[int(r.tile_id)] for s in part]
        assert (r.n_source_tiles, r.n_segments) == (len(expected[int(r.tile_id)]), len(own)) and r.total_length == pytest.approx(total(own))
        assert sorted(contents_of([("x", bytes(r.payload))])["x"]) == sorted(own)


def test_a_configuration_must_name_its_catalog():
    document = {"input_catalogs": {"map": {"path": "x", "version": 4}}}
    with pytest.raises(ValueError, match="no alias"):
        JobConfig.from_dict(document)
    assert JobConfig.from_dict(document, "map").catalog == JobConfig.from_dict(document | {"alias": "map"}).catalog == "x"
