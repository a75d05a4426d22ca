"""The file-per-blob store: only drawn files are opened, empty files are empty tiles."""

import pytest

from tessera.operators import estimation as E
from tessera.sources import file_store

from builders import BLOBS, ROWS, listing, payloads


def test_estimate_reads_only_drawn_files(spark, tmp_path):
    lst, pay = listing(spark, ROWS), payloads(spark, BLOBS)
    drawn = E.sample_layer(lst, "roads", 4, 0.5, seed=11)
    handles = {r.data_handle for r in drawn.collect()}
    assert handles
    folder = str(tmp_path / "files")
    # Only the drawn blobs are written, so opening any other file would fail.
    only_drawn = pay.where(pay.data_handle.isin(sorted(handles)))
    written = file_store.count_files(file_store.write_blob_files(only_drawn, folder)).first()
    assert written.blobs == len(handles)
    from_files = E.horvitz_thompson(file_store.read_tile_summaries(drawn, folder), 0.5).first()
    from_table = E.estimate_with_standard_error(lst, pay, "roads", 4, 0.5, seed=11).first()
    assert from_files.estimate == pytest.approx(from_table.estimate)
    assert from_files.n_draws == from_table.n_draws


def test_zero_byte_file_is_an_empty_tile(spark, tmp_path):
    folder = str(tmp_path / "files")
    file_store.count_files(file_store.write_blob_files(payloads(spark, [("empty", b"")]), folder)).collect()
    tiles = spark.createDataFrame([("t", "empty", 1)], "tile_id string, data_handle string, draws int")
    row = file_store.read_tile_summaries(tiles, folder).first()
    assert (row.n_segments, row.tile_total) == (0, 0.0)


def test_absent_file_fails(spark, tmp_path):
    tiles = spark.createDataFrame([("t", "nothing", 1)], "tile_id string, data_handle string, draws int")
    with pytest.raises(Exception, match="missing"):
        file_store.read_tile_summaries(tiles, str(tmp_path)).collect()
