"""The ingested blob table as a store for lookups, and the faults that must fail a job whatever is read of it."""

import random

import pytest

from tessera.operators import estimation as E
from tessera.operators import totals as TT
from tessera.plans import blob_table, durable, regions

from builders import BLOBS, ROWS, listing, payloads
from test_second_runs import write_catalog


def test_lookup_returns_each_handle_and_the_bytes_read(spark, tmp_path):
    many = [(f"{i:05d}", random.Random(i).randbytes(900)) for i in range(3000)]
    root = write_catalog(spark, str(tmp_path), blobs=many + [("empty", b"")])
    store = blob_table.current_blob_table(spark, root, str(tmp_path / "ingested"), blob_table.COUNTED)
    found, read = blob_table.point_lookup(spark, store, ["00007", "empty", "absent", "00007", None])
    rows = {r.data_handle: (r.found, None if r.payload is None else bytes(r.payload), r.payload_bytes) for r in found.collect()}
    assert rows == {"00007": (True, many[7][1], len(many[7][1])), "empty": (True, b"", 0), "absent": (False, None, None)}
    _, whole = blob_table.point_lookup(spark, store, [h for h, _ in many[::30]])
    assert 0 < read < whole / 4


def test_blob_table_follows_the_raw_store(spark, tmp_path, monkeypatch):
    root, base = write_catalog(spark, str(tmp_path / "c")), str(tmp_path / "ingested")
    assert blob_table.current_blob_table(spark, root, base).count() == len(dict(BLOBS))
    payloads(spark, [("new", b"")]).write.mode("append").parquet(f"{root}/tile_payloads.parquet")
    assert blob_table.current_blob_table(spark, root, base).count() == len(dict(BLOBS)) + 1
    monkeypatch.setattr(blob_table.tables, "ingest_tile_payloads", None)  # an unchanged store is not ingested again
    assert blob_table.current_blob_table(spark, root, base).count() == len(dict(BLOBS)) + 1


def test_most_changed_tile(spark):
    assert blob_table.most_changed_tile_handles(listing(spark, ROWS), "roads") == ["h16a", "h16b"]
    assert blob_table.most_changed_tile_handles(listing(spark, ROWS), "absent") == []


def test_an_empty_sample_fails_even_a_count(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    for estimate in (E.estimate_layer_total, E.estimate_with_standard_error, E.estimate_by_road_class):
        with pytest.raises(Exception, match="empty sample"):
            estimate(lst, pay, "roads", 4, 1e-9, 1).count()
    with pytest.raises(Exception, match="two distinct payload sizes"):
        E.model_assisted_estimate(lst, pay, "roads", 4, 1e-9, 1).count()


def test_a_missing_blob_fails_comparisons_even_in_a_count(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, [b for b in BLOBS if b[0] != "h16b"])
    with pytest.raises(Exception, match="tile 16: missing"):
        TT.generalized_vs_detailed_totals(lst, pay, 4, 0.5, "roads", "other").count()
    with pytest.raises(Exception, match="tile 16: missing"):
        TT.tile_length_delta(lst, pay, "roads", 3, 4).count()


def test_a_missing_blob_fails_jobs_that_filter_by_numbers(spark):
    lst, pay = listing(spark, ROWS), payloads(spark, [b for b in BLOBS if b[0] != "h16b"])
    totals = TT.tile_length_totals(lst, pay, "roads", 4)
    for job in (TT.empty_live_tiles(lst, pay, "roads", 4), totals.where("n_segments > 0"), totals.where("tile_total > 1").select("tile_id")):
        with pytest.raises(Exception, match="tile 16: missing"):
            job.collect()
    with pytest.raises(Exception, match="tile 16: missing"):
        regions.road_regions(totals, 2, 1).count()


def test_incremental_total_takes_in_late_rows(spark, tmp_path):
    """A row of version 2 arrives after version 3 was stored."""
    late = ROWS.index(("roads", "21", 2, "h21a", False))
    root = write_catalog(spark, str(tmp_path / "before"), rows=ROWS[:late] + ROWS[late + 1:])
    durable.incremental_layer_total(spark, root, "roads", 3, str(tmp_path / "state")).first()
    root = write_catalog(spark, str(tmp_path / "after"))
    row = durable.incremental_layer_total(spark, root, "roads", 4, str(tmp_path / "state")).first()
    assert tuple(row)[1:] == pytest.approx(tuple(TT.exact_layer_total(listing(spark, ROWS), payloads(spark, BLOBS), "roads", 4).first()))
