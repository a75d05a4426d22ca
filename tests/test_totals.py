"""Exact totals and breakdowns, against brute-force decoding."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import tile_codec
from tessera.operators import segments as G
from tessera.operators import totals as TT

from builders import BLOBS, ROWS, expected_tile_totals, layers, listing, payloads, versions


def catalog(spark):
    return listing(spark, ROWS), payloads(spark, BLOBS)


@pytest.mark.parametrize("version", [0, 1, 2, 3, 4, 5])
def test_tile_totals(spark, version):
    lst, pay = catalog(spark)
    got = {r.tile_id: (r.n_segments, r.tile_total) for r in
           TT.tile_length_totals(lst, pay, "roads", version).collect()}
    assert got == expected_tile_totals(version)
    total = TT.exact_layer_total(lst, pay, "roads", version).first()
    expected = expected_tile_totals(version)
    assert total.n_tiles == len(expected)
    assert total.n_segments == sum(n for n, _ in expected.values())
    assert math.isclose(total.total, sum(y for _, y in expected.values()))


def test_empty_layer_gives_zeros(spark):
    lst, pay = catalog(spark)
    assert tuple(TT.exact_layer_total(lst, pay, "nothing", 4).first()) == (0, 0, 0.0)


def test_missing_blob_fails(spark):
    lst = listing(spark, ROWS + [("roads", "22", 3, "absent", False)])
    with pytest.raises(Exception, match="missing"):
        TT.exact_layer_total(lst, payloads(spark, BLOBS), "roads", 4).collect()


def test_undecodable_blob_fails(spark):
    # A deliberately truncated payload, made up for the test.
    bad = BLOBS + [("broken", bytes.fromhex("0a0b080111000000"))]
    lst = listing(spark, ROWS + [("roads", "22", 3, "broken", False)])
    with pytest.raises(Exception, match="undecodable"):
        TT.exact_layer_total(lst, payloads(spark, bad), "roads", 4).collect()


def test_totals_by_version_flag_bad_tiles(spark):
    bad = BLOBS + [("broken", bytes.fromhex("0a0b0801"))]
    lst = listing(spark, ROWS + [("roads", "22", 3, "broken", False), ("roads", "22", 4, "h22", False)])
    pay = payloads(spark, bad + [("h22", b"")])
    got = {r.version: r for r in TT.layer_totals_by_version(lst, pay, versions(spark), "roads").collect()}
    assert got[3].bad_tiles == 1 and got[3].total is None
    for v in (0, 1, 2, 5):
        expected = expected_tile_totals(v)
        extra = 1 if v >= 4 else 0  # tile 22, an empty tile from version 4 on
        assert got[v].bad_tiles == 0 and got[v].n_tiles == len(expected) + extra
        assert math.isclose(got[v].total, sum(y for _, y in expected.values()))


def test_road_class_and_parent_rollup(spark):
    lst, pay = catalog(spark)
    by_class = {r.road_class: (r.n_segments, r.total_length) for r in
                TT.length_by_road_class(lst, pay, "roads", 4).collect()}
    assert by_class == {0: (2, 5.0), 1: (2, 11.5), 3: (1, 4.0), 4: (1, 1.25), 5: (1, 100.0)}
    rollup = {r.parent_id: (r.n_tiles, r.total_length) for r in
              TT.parent_tile_rollup(lst, pay, layers(spark), "roads", 4, 1).collect()}
    # Level-2 ids 16..19 have parent 4, ids 20..23 parent 5.
    assert rollup["4"][0] == 3 and rollup["5"][0] == 2


def test_segment_checks(spark):
    lst, pay = catalog(spark)
    dups = G.duplicate_segments_within_tile(lst, pay, "roads", 4).collect()
    assert [(r.tile_id, r.segment_id, r.copies, r.identical) for r in dups] == [("18", 4, 2, True)]
    shared = G.segments_in_several_tiles(lst, pay, "roads", 4).collect()
    assert [(r.segment_id, r.n_tiles, r.tile_ids) for r in shared] == [(1, 2, ["16", "21"])]
    counts = G.distinct_segment_count(lst, pay, "roads", 4).first()
    assert tuple(counts) == (7, 5, 2)


def test_catalog_total_matches_python_decoding(spark, small_catalog):
    import duckdb

    from tessera.sources.catalog import Catalog

    con = duckdb.connect()
    snap = con.execute(f"""
        WITH d AS (SELECT DISTINCT tile_id, version, data_handle, deleted
                   FROM '{small_catalog}/tile_listing.parquet'
                   WHERE layer = 'road-topology' AND version <= 4)
        SELECT tile_id, arg_max(data_handle, version) FILTER (WHERE true) AS h,
               arg_max(deleted, version) AS del FROM d GROUP BY tile_id""").fetchall()
    blobs = dict(con.execute(f"SELECT data_handle, any_value(payload) FROM "
                             f"'{small_catalog}/tile_payloads.parquet' GROUP BY 1").fetchall())
    cls = tile_codec.road_tile_class()
    live = [(t, h) for t, h, d in snap if not d]
    expected = sum(sum(s.length for s in cls.FromString(blobs[h]).segment) for _, h in live)
    c = Catalog(spark, small_catalog)
    got = TT.exact_layer_total(c.listing(), c.payloads(), "road-topology", 4).first()
    assert got.n_tiles == len(live)
    assert math.isclose(got.total, expected, rel_tol=1e-12)
