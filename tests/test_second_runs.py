"""Jobs that keep state, run again after late, replayed, faulty or conflicting rows have arrived."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tessera import session
from tessera.functions import sampling
from tessera.operators import estimation, payloads as P, quality, totals
from tessera.plans import catalog_jobs as jobs
from tessera.plans import durable, submit, tables
from tessera.streaming import listing_stream

from builders import BLOBS, ROWS, encode, expected_snapshot, expected_tile_totals, layers, listing, payloads, versions


def write_catalog(spark, root, rows=ROWS, blobs=BLOBS):
    listing(spark, rows).write.parquet(f"{root}/tile_listing.parquet")
    payloads(spark, blobs).write.parquet(f"{root}/tile_payloads.parquet")
    layers(spark).write.parquet(f"{root}/map_layers.parquet")
    versions(spark).write.parquet(f"{root}/catalog_versions.parquet")
    return root


def test_upsert_applies_late_rows_and_answers_earlier_versions(spark, tmp_path):
    path, late = str(tmp_path / "table"), ("roads", "22", 2, "h22late", False)
    tables.snapshot_table_upsert(spark, listing(spark, ROWS), "roads", 3, path)
    for version in (3, 5, 1):
        got = {tuple(r) for r in tables.snapshot_table_upsert(spark, listing(spark, [*ROWS, late]), "roads", version, path).collect()}
        assert got == {(t, v, h) for t, (v, h) in expected_snapshot(version, [*ROWS, late]).items()}


def test_incremental_total_outlives_a_fault_that_the_version_mends(spark, tmp_path):
    root = write_catalog(spark, str(tmp_path / "c"), blobs=[b for b in BLOBS if b[0] != "h17a"])
    row = durable.incremental_layer_total(spark, root, "roads", 1, str(tmp_path / "state")).first()
    want = expected_tile_totals(1)
    assert row.n_tiles == len(want) and math.isclose(row.total, sum(t for _, t in want.values()))
    broken = write_catalog(spark, str(tmp_path / "d"), blobs=[b for b in BLOBS if b[0] != "h17b"])
    with pytest.raises(Exception, match="tile 17: missing"):
        durable.incremental_layer_total(spark, broken, "roads", 1, str(tmp_path / "other")).first()


def test_conflict_in_a_later_load_takes_the_stored_row_away(spark, tmp_path):
    table, held = str(tmp_path / "blobs"), str(tmp_path / "held")
    tables.ingest_tile_payloads(spark, payloads(spark, BLOBS), table, held)
    other = payloads(spark, [("h17a", b""), ("new", b"")])
    for blobs in (other, other, payloads(spark, BLOBS)):
        got = {r.data_handle for r in tables.ingest_tile_payloads(spark, blobs, table, held).collect()}
        assert got == {h for h, _ in BLOBS} - {"h17a"} | {"new"}
    assert {(r.data_handle, bytes(r.payload)) for r in spark.read.parquet(held).collect()} == {("h17a", b""), ("h17a", dict(BLOBS)["h17a"])}


def test_stream_totals_do_not_read_a_replayed_row_again(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    listing(spark, ROWS).coalesce(1).write.parquet(source)
    first = listing_stream.stream_layer_totals(spark, source, payloads(spark, BLOBS), "roads", table, checkpoint).first()
    listing(spark, [r for r in ROWS if r[3] == "h18a"]).coalesce(1).write.mode("append").parquet(source)
    gone = payloads(spark, [b for b in BLOBS if b[0] != "h18a"])
    again = listing_stream.stream_layer_totals(spark, source, gone, "roads", table, checkpoint).first()
    want = expected_tile_totals(5)
    assert first == again and (first.n_tiles, first.bad_tiles) == (len(want), 0)
    assert math.isclose(first.total, sum(t for _, t in want.values()))


def test_stream_snapshot_equals_the_batch_snapshot(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    listing(spark, ROWS).repartition(4).write.parquet(source)
    got = {tuple(r) for r in listing_stream.stream_layer_snapshot(spark, source, "roads", table, checkpoint).collect()}
    assert got == {(t, v, h) for t, (v, h) in expected_snapshot(5).items()}


def test_a_missing_blob_fails_whatever_is_read(spark):
    lst, blobs = listing(spark, ROWS), payloads(spark, [b for b in BLOBS if b[0] != "h18a"])
    tiles = totals.tile_length_totals(lst, blobs, "roads", 4)
    fetched = P.fetch_payloads(lst.where("version = 0 and layer = 'roads'").select("tile_id", "data_handle"), blobs)
    for read in (tiles.count, tiles.select("tile_id").collect, fetched.count, fetched.select("tile_id").collect,
                 totals.exact_layer_total(lst, blobs, "roads", 4).select("n_tiles").collect):
        with pytest.raises(Exception, match="tile 18: missing"):
            read()


@pytest.mark.parametrize("fraction", [20.0, 900.0, 1e-12])
def test_draws_follow_the_poisson_law_for_any_fraction(spark, fraction):
    tiles = spark.range(4000).select(F.col("id").cast("string").alias("tile_id"))
    row = estimation.sample_tiles(tiles, fraction, 7).agg(F.coalesce(F.sum("draws"), F.lit(0)), F.var_samp("draws")).first()
    assert abs(row[0] - 4000 * fraction) <= 4 * math.sqrt(4000 * fraction) + 1
    assert fraction < 1 or row[1] == pytest.approx(fraction, rel=0.15)
    with pytest.raises(ValueError):
        sampling.check_fraction(0)


def test_resumable_total_continues_in_a_stopped_unit(spark, tmp_path, monkeypatch):
    root, state = write_catalog(spark, str(tmp_path / "c")), str(tmp_path / "state")
    payloads(spark, [("late", b"")]).write.mode("append").parquet(f"{root}/tile_payloads.parquet")
    summaries, calls = P.blob_summaries, []

    def stops(blobs):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return summaries(blobs)

    monkeypatch.setattr(P, "blob_summaries", stops)
    with pytest.raises(KeyboardInterrupt):
        durable.resumable_exact_total(spark, root, "roads", 4, state, files_per_unit=1)
    units = len(spark.read.parquet(f"{root}/tile_payloads.parquet").inputFiles())
    row = durable.resumable_exact_total(spark, root, "roads", 4, state, files_per_unit=1).first()
    assert len(calls) == units + 1  # the finished unit is not done again
    assert math.isclose(row.total, sum(t for _, t in expected_tile_totals(4).values()))


def test_state_folder_is_the_same_for_a_new_context(spark):
    assert session.stored_path(spark, "x", "a") == session.stored_path(spark, "x", "a") != session.stored_path(spark, "x", "b")
    assert not session.checkpoint_root(spark).endswith(spark.sparkContext.getCheckpointDir().rsplit("/", 1)[1])


def test_segment_table_types_and_payload_quarantine(spark, tmp_path):
    root = write_catalog(spark, str(tmp_path / "c"), blobs=[*(b for b in BLOBS if b[0] != "h17a"), ("h17a", b"\xff")])
    table = jobs.decode_segments_table(spark, root)
    assert dict(table.dtypes)["version"] == "bigint" and table.where("tile_id = '18'").count() == 3
    held = str(tmp_path / "held")
    assert [(r.data_handle, r.reason) for r in jobs.validate_tile_payloads(spark, root, held).collect()] == [("h17a", "undecodable")]
    assert spark.read.parquet(held).count() == 1


def test_conflicts_are_counted_among_valid_rows_only(spark):
    rows = [("roads", "16", 1, "good", False), ("roads", "16", 1, None, False), ("roads", "17", 1, "a", False), ("roads", "17", 1, "b", False)]
    found = tables.validate_listing(listing(spark, rows), layers(spark), versions(spark)).collect()
    assert {(r.tile_id, r.data_handle): r.reason for r in found} == {
        ("16", "good"): None, ("16", None): "handle_mismatch", ("17", "a"): "conflicting_rows", ("17", "b"): "conflicting_rows"}


def test_submitted_job_publishes_to_its_output(spark, tmp_path):
    root, out = write_catalog(spark, str(tmp_path / "c")), str(tmp_path / "out")
    config = tmp_path / "job.json"
    document = {"input_catalogs": {"map": {"path": root, "version": 4}}, "output_catalog": {"path": out}, "alias": "map", "layer": "roads"}
    config.write_text(json.dumps(document, indent=1))
    total = sum(t for _, t in expected_tile_totals(4).values())
    row = submit.run(spark, str(config)).first()
    assert (row.layer, row.version, row.mode) == ("roads", 4, "exact") and math.isclose(row.total, total)
    assert [r.value for r in spark.read.text(out).collect()] == [row.value] == [f"{round(total / 1000)}km"]
    with pytest.raises(Exception):
        submit.run(spark, str(config))
    config.write_text(json.dumps({**document, "output_catalog": {}}))
    with pytest.raises(ValueError, match="output"):
        submit.run(spark, str(config))


def test_rewrites_without_a_changed_segment(spark):
    rows = [("roads", "16", 0, "a", False), ("roads", "16", 1, "b", False), ("roads", "16", 1, "b", False), ("roads", "16", 2, "c", False),
            ("roads", "17", 0, "a", False), ("roads", "17", 1, None, True), ("roads", "17", 2, "b", False),
            ("roads", "18", 0, "gone", False), ("roads", "18", 3, "a", False), ("roads", "19", 0, "e", False), ("roads", "19", 3, "f", False)]
    blobs = [("a", encode([(1, 2.0, 1), (2, 3.0, 0)])), ("b", encode([(2, 3.0, 0), (1, 2.0, 1)])), ("c", encode([(1, 2.0, 1)])), ("e", b""), ("f", b"")]
    found = quality.unchanged_tile_rewrites(listing(spark, rows), payloads(spark, blobs), layers(spark)).collect()
    assert sorted(map(tuple, found)) == [("roads", "16", 1, 0, len(blobs[1][1])), ("roads", "19", 3, 0, 0)]


def test_coverage_gaps(spark):
    dims = spark.createDataFrame([("roads", "quadtile", 2, "", None, False), ("fine", "quadtile", 3, "", None, False), ("old", "quadtile", 2, "", None, True),
                                  ("none", "quadtile", 2, "", None, False), ("coarse", "quadtile", 0, "", None, False)], layers(spark).schema)
    rows = [("roads", "16", 0, "a", False), ("roads", "17", 0, "a", False), ("roads", "20", 0, "a", False), ("roads", "31", 0, "a", False),
            ("roads", "31", 1, None, True), ("roads", "99", 0, "a", False), ("fine", "64", 0, "a", False), ("fine", "80", 5, "a", False)]
    found = quality.layer_coverage_gaps(listing(spark, rows), dims, "roads", 4, 1).collect()
    assert sorted(map(tuple, found)) == [("4", "none", 2), ("5", "fine", 1), ("5", "none", 1)]


def test_breakdowns_of_a_small_layer(spark, tmp_path):
    """Expected values worked out by hand from the rows in builders.py at version 4."""
    root = write_catalog(spark, str(tmp_path / "c"))
    at = {"layer": "roads", "version": 4}
    want = {t: total for t, (_, total) in expected_tile_totals(4).items()}
    assert {r.tile_id: r.tile_total for r in jobs.top_tiles_by_length(spark, root, **at).collect()} == want
    assert {r.tile_id for r in jobs.empty_live_tiles(spark, root, **at).collect()} == {"19"}
    assert {(r.tile_id, r.payload_bytes) for r in jobs.fetch_tile_payloads(spark, root, **at).collect()} == {
        (t, len(dict(BLOBS)[h])) for t, (_, h) in expected_snapshot(4).items()}
    assert jobs.decode_road_tiles(spark, root, **at).count() >= len([s for s in want if want[s]])
    assert jobs.decode_payloads_by_descriptor(spark, root, **at).count() == len(want)
    assert {r.data_handle for r in quality.validate_tile_payloads(listing(spark, ROWS), payloads(spark, [("h16a", encode([]))]), layers(spark)).collect()} \
        == {r[3] for r in ROWS if r[0] == "roads" and r[3]} - {"h16a"}
