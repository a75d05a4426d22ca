"""Snapshots, diffs and histories of the change log."""

import pytest

from tessera.operators import snapshot as S

from builders import ROWS, expected_snapshot, layers, listing, versions
from conftest import duckdb_catalog, rows_of


@pytest.mark.parametrize("version", [0, 1, 2, 3, 4, 5])
def test_snapshot_matches_brute_force(spark, version):
    got = {r.tile_id: (r.version, r.data_handle) for r in
           S.layer_snapshot(listing(spark, ROWS), "roads", version).collect()}
    assert got == expected_snapshot(version)


def test_delete_and_add_back(spark):
    df = listing(spark, ROWS)
    assert "16" in {r.tile_id for r in S.layer_snapshot(df, "roads", 0).collect()}
    assert "16" not in {r.tile_id for r in S.layer_snapshot(df, "roads", 3).collect()}
    assert ("16", "h16b") in {(r.tile_id, r.data_handle) for r in S.layer_snapshot(df, "roads", 4).collect()}


def test_version_diff(spark):
    got = {r.tile_id: (r.change, r.handle_a, r.handle_b)
           for r in S.tile_version_diff(listing(spark, ROWS), "roads", 1, 4).collect()}
    assert got == {"16": ("rewritten", "h16a", "h16b"), "17": ("removed", "h17b", None),
                   "21": ("added", None, "h21a")}


def test_change_history(spark):
    got = {r.tile_id: ([(h.version, h.kind) for h in r.history], r.live_at_latest)
           for r in S.tile_change_history(listing(spark, ROWS), "roads").collect()}
    assert got["16"] == ([(0, "added"), (2, "deleted"), (4, "readded")], True)
    assert got["17"] == ([(0, "added"), (1, "rewritten"), (3, "deleted")], False)
    assert got["18"] == ([(0, "added")], True)


def test_live_counts_per_version(spark):
    got = {(r.layer, r.version): (r.live_tiles, r.removed_tiles) for r in
           S.live_tile_counts(listing(spark, ROWS), layers(spark), versions(spark)).collect()}
    for v in range(6):
        assert got[("roads", v)][0] == len(expected_snapshot(v))
    assert got[("roads", 3)] == (4, 2)
    assert got[("other", 5)] == (1, 0)


@pytest.mark.parametrize("name,fn,key", [
    ("layer_snapshot", lambda c: S.layer_snapshot(c.listing(), "road-topology", 4), ["tile_id"]),
    ("version_change_summary", lambda c: S.version_change_summary(c.listing()), ["layer", "version"]),
    ("live_tile_counts_by_layer", lambda c: S.live_tile_counts(c.listing(), c.layers(), c.versions()),
     ["layer", "version"]),
    ("tile_version_diff", lambda c: S.tile_version_diff(c.listing(), "road-topology", 3, 4), ["tile_id"]),
])
def test_against_reference_sql(spark, data_dir, name, fn, key):
    from importlib import resources

    from tessera.sources.catalog import Catalog

    for sf in ("sf0.001", "odd"):
        folder = f"{data_dir}/{sf}"
        sql = resources.files("tessera.operators").joinpath(f"sql/{name}.sql").read_text()
        con = duckdb_catalog(folder)
        expected = con.execute(sql).fetchdf().to_dict("records")
        expected = sorted(expected, key=lambda r: tuple(str(r[k]) for k in key))
        got = rows_of(fn(Catalog(spark, folder)), key)
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            assert {k: g[k] for k in e} == {k: (None if e[k] != e[k] else e[k]) for k in e}
