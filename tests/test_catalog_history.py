"""A catalog's history cut at a version, and the fields that its payloads hold."""

from __future__ import annotations

from tessera.functions import tile_codec
from tessera.operators import quality
from tessera.plans import tables
from tessera.sources.catalog import Catalog

from builders import BLOBS, ROWS, encode, expected_snapshot, layers, listing, payloads


def test_compacted_catalog_keeps_later_snapshots_and_needed_blobs(spark, tmp_path):
    out = tables.compact_catalog_history(spark, listing(spark, ROWS), payloads(spark, BLOBS), 3, str(tmp_path / "a"))
    rows = sorted(tuple(r)[:5] for r in out.collect())
    want = [(layer, t, 3, h, False) for layer in ("roads", "other") for t, (_, h) in expected_snapshot(3, layer=layer).items()]
    assert rows == sorted(want + [(r[0], r[1], r[2], r[3], r[4]) for r in ROWS if r[2] > 3])
    for version in (3, 4, 5):
        after = expected_snapshot(version, [(layer, t, v, h, d) for layer, t, v, h, d in rows])
        assert {t: h for t, (_, h) in after.items()} == {t: h for t, (_, h) in expected_snapshot(version).items()}
    blobs = Catalog(spark, str(tmp_path / "a")).payloads()
    kept = [(r.data_handle, bytes(r.payload)) for r in blobs.collect()]
    assert sorted(kept) == sorted({(h, p) for h, p in BLOBS if h in {r[3] for r in rows}})
    again = tables.compact_catalog_history(spark, out, blobs, 3, str(tmp_path / "b"))
    assert sorted(tuple(r)[:5] for r in again.collect()) == rows


def test_fields_of_payloads_known_and_unknown(spark):
    tile = tile_codec.road_tile_class()()
    tile.segment.add(segment_id=1, speed_category=2)
    unknown = tile.SerializeToString() + b"\x38\x05"  # field 7, a varint
    blobs = [("a", encode([(1, 2.0, 1), (2, 3.0, 0)])), ("b", unknown), ("b", unknown), ("c", b""), ("d", b"\x0a\x05")]
    rows = [("roads", "16", 0, "a", False), ("roads", "17", 0, "b", False), ("roads", "17", 0, "b", False), ("roads", "18", 0, "c", False),
            ("roads", "19", 0, "d", False), ("roads", "20", 0, "gone", False), ("roads", "16", 1, None, True), ("other", "16", 0, "a", False)]
    found = quality.payload_field_inventory(listing(spark, rows), payloads(spark, blobs), layers(spark)).collect()
    assert sorted(map(tuple, found)) == [
        ("roads", 0, "Segment", 1, 0, 2, 3), ("roads", 0, "Segment", 2, 1, 1, 2), ("roads", 0, "Segment", 3, 0, 1, 1),
        ("roads", 0, "Segment", 5, 0, 1, 1), ("roads", 0, "Tile", 1, 2, 2, 3), ("roads", 0, "Tile", 7, 0, 1, 1)]
