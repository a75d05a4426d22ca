"""Lookups of a few blobs, and sums by road class made where blobs are scanned."""

import pytest

from tessera.operators import payloads as P
from tessera.operators import totals as TT
from tessera.plans import tables

from builders import BLOBS, ROWS, encode, listing, payloads


@pytest.mark.parametrize("wanted", [[], ["h17a"], ["h17a", "absent"], [h for h, _ in BLOBS] + [f"absent-{i}" for i in range(30)]])
def test_lookup_finds_the_wanted_blobs_only(spark, tmp_path, wanted):
    store = tables.ingest_tile_payloads(spark, payloads(spark, BLOBS), str(tmp_path / "blobs"), str(tmp_path / "held"))
    found = {r.data_handle: bytes(r.payload) for r in P.lookup_blobs(store, wanted).collect()}
    assert found == {h: p for h, p in BLOBS if h in wanted}


@pytest.mark.parametrize("filters, broadcasts", [(1000, 1000), (0, 1000), (0, 0)])
def test_only_referenced_blobs_remain(spark, monkeypatch, filters, broadcasts):
    """Each way to find them, with a bitmap large enough that no other blob stays by chance."""
    monkeypatch.setattr(P, "MAX_FILTER_HANDLES", filters)
    monkeypatch.setattr(P, "MAX_BROADCAST_HANDLES", broadcasts)
    blobs = payloads(spark, [(f"h{i}", b"x") for i in range(3000)] + [("h7", b"x"), (None, b"x")])
    tiles = spark.createDataFrame([(f"h{i}",) for i in (*range(0, 3000, 7), 7, 9999)] + [(None,)], "data_handle string")
    found = [r.data_handle for r in P.referenced_blobs(blobs, tiles).collect()]
    wanted = {f"h{i}" for i in range(0, 3000, 7)}
    assert wanted <= set(found) and found.count("h7") == 2
    assert len(set(found) - wanted) <= (400 if broadcasts == 0 else 0)


def test_lookup_reaches_the_scan_as_equalities(spark, tmp_path, capsys):
    payloads(spark, BLOBS).write.parquet(str(tmp_path / "blobs"))
    P.lookup_blobs(spark.read.parquet(str(tmp_path / "blobs")), [f"h{i}" for i in range(12)]).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "Or(In(data_handle" in pushed


def test_class_sums_equal_the_segments_of_live_tiles(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    got = {(r.tile_id, r.road_class): (r.n_segments, r.total_length) for r in TT.tile_class_lengths(lst, pay, "roads", 4).collect()}
    # Tile 18 repeats a segment, tile 19 is empty, and tile 17 was deleted.
    assert got == {("16", 1): (1, 11.0), ("16", 3): (1, 4.0), ("18", 0): (2, 5.0), ("18", 4): (1, 1.25),
                   ("20", 5): (1, 100.0), ("21", 1): (1, 0.5)}


@pytest.mark.parametrize("blob", [None, b"\x0a\xff"])
def test_class_sums_fail_on_a_bad_blob(spark, blob):
    """Blobs that are left out or cut short for the test."""
    blobs = [(h, p) for h, p in BLOBS if h != "h18a"] + ([("h18a", blob)] if blob else [])
    with pytest.raises(Exception, match="tile 18: (missing|undecodable)"):
        TT.length_by_road_class(listing(spark, ROWS), payloads(spark, blobs), "roads", 4).count()


def test_class_sums_of_an_empty_layer(spark):
    only_empty = [("roads", "16", 0, "none", False)]
    got = TT.length_by_road_class(listing(spark, only_empty), payloads(spark, [("none", encode([]))]), "roads", 0)
    assert got.collect() == []
