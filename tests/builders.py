"""Small catalogs built in tests, with the odd rows real data has."""

from __future__ import annotations

import datetime as dt
import random

from tessera import schemas
from tessera.functions import tile_codec

T0 = dt.datetime(2026, 1, 5)


def encode(segments):
    """Encode (segment_id, length, road_class) triples as a road tile payload."""
    tile = tile_codec.road_tile_class()()
    for segment_id, length, road_class in segments:
        seg = tile.segment.add()
        seg.segment_id, seg.length, seg.road_class = segment_id, length, road_class
    return tile.SerializeToString()


def listing(spark, rows):
    """rows: (layer, tile_id, version, data_handle, deleted[, received_days])."""
    full = []
    for r in rows:
        layer, tile_id, version, handle, deleted = r[:5]
        days = r[5] if len(r) > 5 else version * 28
        full.append((layer, tile_id, version, handle, deleted, None, T0 + dt.timedelta(days=days), None))
    return spark.createDataFrame(full, schemas.LISTING)


def payloads(spark, blobs):
    """blobs: (data_handle, payload bytes)."""
    return spark.createDataFrame([(h, p, T0) for h, p in blobs], schemas.PAYLOADS)


def versions(spark, n=6):
    return spark.createDataFrame(
        [(v, T0 + dt.timedelta(days=28 * v), "full" if v == 0 else "incremental", v - 1 if v else None)
         for v in range(n)], schemas.VERSIONS)


def layers(spark):
    return spark.createDataFrame(
        [("roads", "quadtile", 2, "application/x-protobuf", "road_tile.v2", False),
         ("other", "generic", None, "application/json", None, False)], schemas.LAYERS)


# A small layer with the cases that matter: a tile deleted and added back, a
# tile rewritten then deleted, an exact copy of a row, a late row of an old
# version, an empty tile, a repeated segment and another layer that must not
# leak in. Tile ids are level-2 quadtiles (16..31).
ROWS = [
    ("roads", "16", 0, "h16a", False), ("roads", "16", 2, None, True), ("roads", "16", 4, "h16b", False),
    ("roads", "17", 0, "h17a", False), ("roads", "17", 1, "h17b", False), ("roads", "17", 3, None, True),
    ("roads", "18", 0, "h18a", False), ("roads", "18", 0, "h18a", False),
    ("roads", "19", 1, "h19a", False, 200),
    ("roads", "20", 0, "h20a", False), ("roads", "20", 5, "h20b", False),
    ("roads", "21", 2, "h21a", False),
    ("other", "16", 0, "o16", False),
]
BLOBS = [
    ("h16a", encode([(1, 10.0, 1)])), ("h16b", encode([(1, 11.0, 1), (2, 4.0, 3)])),
    ("h17a", encode([(3, 5.0, 2)])), ("h17b", encode([(3, 6.0, 2)])),
    ("h18a", encode([(4, 2.5, 0), (4, 2.5, 0), (5, 1.25, 4)])), ("h18a", encode([(4, 2.5, 0), (4, 2.5, 0), (5, 1.25, 4)])),
    ("h19a", b""), ("h20a", encode([(6, 100.0, 5)])), ("h20b", encode([(6, 90.0, 5)])),
    ("h21a", encode([(1, 0.5, 1)])), ("o16", encode([(9, 1000.0, 1)])),
    ("orphan", encode([(99, 1.0, 1)])),
]


def expected_snapshot(version, rows=ROWS, layer="roads"):
    """Brute-force snapshot: {tile_id: (version, handle)} of live tiles."""
    latest = {}
    for r in rows:
        if r[0] != layer or r[2] > version:
            continue
        if r[1] not in latest or r[2] > latest[r[1]][0]:
            latest[r[1]] = (r[2], r[3], r[4])
    return {t: (v, h) for t, (v, h, d) in latest.items() if not d}


def expected_tile_totals(version):
    blobs = dict(BLOBS)
    cls = tile_codec.road_tile_class()
    out = {}
    for tile, (_, handle) in expected_snapshot(version).items():
        segs = cls.FromString(blobs[handle]).segment
        out[tile] = (len(segs), sum(s.length for s in segs))
    return out


def random_catalog(seed, tiles=40, last_version=7, first_tile=4 ** 4):
    """Made-up (listing rows, blobs) of layer "roads" whose tiles are rewritten, deleted and added back.

    Rows repeat and arrive late; blobs repeat, are missing or cut short; rewrites keep
    most segments, and some keep the total. Tile ids are those of level 4.
    """
    draw = random.Random(seed)
    rows, blobs = [], []
    for tile in draw.sample(range(first_tile, 2 * first_tile), tiles):
        segments = [(i, draw.randint(0, 400) / 4, draw.randint(0, 3)) for i in range(draw.randint(0, 6))]
        live = False
        for version in sorted(draw.sample(range(last_version + 1), draw.randint(1, 5))):
            late = draw.choice([0, 0, 0, 0, 40, 75])
            if live and draw.random() < 0.25:
                live = False
                rows.append(("roads", str(tile), version, None, True, version * 28 + 1 + late))
                continue
            live, handle = True, f"{draw.getrandbits(64):016x}"
            kind = draw.random()
            if kind < 0.4:
                segments = segments[1:] + [(draw.randint(10, 15), draw.randint(0, 400) / 4, 1)] * draw.randint(1, 2)
            elif kind < 0.6:
                segments = [(i, length * draw.choice([1, 1, 2]), road_class) for i, length, road_class in segments]
            rows.append(("roads", str(tile), version, handle, False, version * 28 + 1 + late))
            kind = draw.random()
            if kind > 0.12:
                blobs += [(handle, encode(segments) if kind > 0.2 or not segments else encode(segments)[:-1])] * draw.choice([1, 1, 2])
    rows += draw.sample(rows, 5)
    draw.shuffle(rows)
    return rows, blobs


def contents_of(blobs):
    """{handle: its segments (segment_id, length, road_class)}, without blobs that cannot be decoded."""
    found = {}
    for handle, payload in blobs:
        try:
            found[handle] = [(s.segment_id, s.length, s.road_class) for s in tile_codec.road_tile_class().FromString(payload).segment]
        except Exception:
            continue
    return found
