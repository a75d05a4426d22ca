"""Jobs that write: publishing, resumable and incremental totals, maintained tables."""

import math

import pytest

from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.plans import durable, tables
from tessera.plans.config import JobConfig
from tessera.plans.jobs import exact_job
from tessera.sources.catalog import Catalog

from builders import BLOBS, ROWS, expected_snapshot, layers, listing, payloads, versions


@pytest.fixture()
def catalog_dir(spark, tmp_path):
    root = str(tmp_path / "catalog")
    listing(spark, ROWS).write.parquet(f"{root}/tile_listing.parquet")
    payloads(spark, BLOBS).write.parquet(f"{root}/tile_payloads.parquet")
    layers(spark).write.parquet(f"{root}/map_layers.parquet")
    versions(spark).write.parquet(f"{root}/catalog_versions.parquet")
    return root


def exact(spark, root, version):
    c = Catalog(spark, root)
    return TT.exact_layer_total(c.listing(), c.payloads(), "roads", version).first()


def test_publish_writes_one_line_and_refuses_to_overwrite(spark, catalog_dir, tmp_path):
    out = str(tmp_path / "published")
    rows = durable.publish_total_summary(spark, catalog_dir, "roads", 4, out, unit="m").collect()
    assert [r.value for r in rows] == [f"{round(exact(spark, catalog_dir, 4).total)}m"]
    parts = [p for p in (tmp_path / "published").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    with pytest.raises(Exception):
        durable.publish_total_summary(spark, catalog_dir, "roads", 4, out)


def test_resumable_total_resumes_without_double_counting(spark, catalog_dir, tmp_path):
    state = str(tmp_path / "progress")
    first = durable.resumable_exact_total(spark, catalog_dir, "roads", 4, state).first()
    again = durable.resumable_exact_total(spark, catalog_dir, "roads", 4, state).first()
    assert tuple(first) == tuple(again) == tuple(exact(spark, catalog_dir, 4))
    other = durable.resumable_exact_total(spark, catalog_dir, "roads", 5, state).first()
    assert tuple(other) == tuple(exact(spark, catalog_dir, 5))


@pytest.mark.parametrize("version", [1, 2, 3, 4, 5])
def test_incremental_total_equals_exact(spark, catalog_dir, tmp_path, version):
    state = str(tmp_path / "incremental")
    for v in range(1, version + 1):
        row = durable.incremental_layer_total(spark, catalog_dir, "roads", v, state).first()
    expected = exact(spark, catalog_dir, version)
    assert (row.version, row.n_tiles, row.n_segments) == (version, expected.n_tiles, expected.n_segments)
    assert math.isclose(row.total, expected.total)


def test_snapshot_upsert_is_idempotent_and_ignores_older_rows(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    lst = listing(spark, ROWS)
    got = {(r.tile_id, r.version, r.data_handle) for r in tables.snapshot_table_upsert(spark, lst, "roads", 3, path).collect()}
    assert got == {(t, v, h) for t, (v, h) in expected_snapshot(3).items()}
    again = {tuple(r) for r in tables.snapshot_table_upsert(spark, lst, "roads", 3, path).collect()}
    assert again == got
    # A late row of an old version arrives after version 3 was merged.
    late = listing(spark, ROWS + [("roads", "17", 2, "h17late", False)])
    after = {tuple(r) for r in tables.snapshot_table_upsert(spark, late, "roads", 5, path).collect()}
    assert after == {(t, v, h) for t, (v, h) in expected_snapshot(5).items()}


def test_ingest_listing_is_idempotent_and_quarantines(spark, catalog_dir, tmp_path):
    raw = str(tmp_path / "raw")
    bad_rows = ROWS + [("roads", "99", 1, "hbad", False), ("roads", "16", 1, None, False),
                       ("nowhere", "16", 1, "x", False)]
    listing(spark, bad_rows).write.parquet(raw)
    c = Catalog(spark, catalog_dir)
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    first = tables.ingest_tile_listing(spark, raw, c.layers(), c.versions(), table, quarantine).count()
    second = tables.ingest_tile_listing(spark, raw, c.layers(), c.versions(), table, quarantine).count()
    assert first == second == len(set(ROWS))
    reasons = {(r.layer, r.tile_id): r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {("roads", "99"): "bad_tile_id", ("roads", "16"): "handle_mismatch",
                       ("nowhere", "16"): "unknown_layer"}


def test_ingest_payloads_quarantines_conflicts(spark, tmp_path):
    blobs = payloads(spark, BLOBS + [("h17a", b"\x0a\x00")])
    table, quarantine = str(tmp_path / "blobs"), str(tmp_path / "conflicts")
    first = {r.data_handle for r in tables.ingest_tile_payloads(spark, blobs, table, quarantine).collect()}
    again = tables.ingest_tile_payloads(spark, blobs, table, quarantine).count()
    assert "h17a" not in first and len(first) == len({h for h, _ in BLOBS}) - 1 == again
    assert {r.data_handle for r in spark.read.parquet(quarantine).collect()} == {"h17a"}


def test_configured_job_resolves_catalog_and_logs(spark, catalog_dir, caplog):
    import logging

    caplog.set_level(logging.INFO)
    config = JobConfig.from_dict({"input_catalogs": {"map": {"path": catalog_dir, "version": 4}},
                                  "alias": "map", "layer": "roads"})
    row = exact_job(spark, config).first()
    assert tuple(row) == tuple(exact(spark, catalog_dir, 4))
    assert any(f"{round(row.total)}m" in m for m in caplog.messages)


def test_snapshot_is_stable(spark):
    assert S.layer_snapshot(listing(spark, ROWS), "roads", 5).count() == len(expected_snapshot(5))
