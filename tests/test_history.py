"""Tables over all versions of a layer against plain loops over its tiles and versions."""

from __future__ import annotations

import pytest

from tessera.plans import history
from tessera.streaming import change_alerts

from builders import contents_of, encode, expected_snapshot, listing, payloads, random_catalog
from test_second_runs import write_catalog

VERSIONS = range(8)


@pytest.fixture(scope="module", params=[1, 2])
def catalog(request):
    return random_catalog(request.param)


def states(rows, contents):
    """{tile: [its segments at each version]}: None where it is not live, "bad" where it cannot be read."""
    live = [{t: handle for t, (_, handle) in expected_snapshot(v, rows).items()} for v in VERSIONS]
    return {tile: [contents.get(at[tile], "bad") if tile in at else None for at in live] for tile in {r[1] for r in rows}}


def test_segment_history_equals_a_loop_over_all_versions(spark, catalog, tmp_path):
    rows, blobs = catalog
    expected = set()
    for tile, own in states(rows, contents_of(blobs)).items():
        entries = [set(s) if isinstance(s, list) else set() for s in own]
        for entry in set().union(*entries):
            held = [entry in e for e in entries] + [False]
            starts = [v for v in VERSIONS if held[v] and (v == 0 or not held[v - 1])]
            for start in starts:
                end = held.index(False, start)
                expected.add((tile, *entry, start, end if end <= VERSIONS[-1] else None))
    out = str(tmp_path / "out")
    got = [tuple(r) for r in history.segment_history_table(spark, write_catalog(spark, str(tmp_path / "c"), rows, blobs), "roads", out).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    bad = {(r[1], r[2]) for r in rows if not r[4] and r[3] not in contents_of(blobs)}
    reasons = {(r.tile_id, r.version): r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(reasons) == bad and set(reasons.values()) == {"missing", "undecodable"}


def plain_length_changes(rows, blobs):
    def summary(state):
        return None if state is None else (None, None) if state == "bad" else (len(state), sum(s[1] for s in state))

    expected = set()
    for tile, own in states(rows, contents_of(blobs)).items():
        sums = [None, *map(summary, own)]
        expected |= {(tile, v, new is None, *(new or (None, None))) for v, (old, new) in enumerate(zip(sums, sums[1:], strict=False)) if old != new}
    return expected


def test_derived_layer_equals_a_loop_and_grows_by_new_versions(spark, catalog, tmp_path):
    rows, blobs = catalog
    early = write_catalog(spark, str(tmp_path / "early"), [r for r in rows if r[2] < 5], blobs)
    table = str(tmp_path / "table")
    first = history.derived_tile_length_layer(spark, early, "roads", table).collect()
    assert {tuple(r) for r in first} == {r for r in plain_length_changes(rows, blobs) if r[1] < 5}
    full = write_catalog(spark, str(tmp_path / "full"), rows, blobs)
    for _ in range(2):
        got = [tuple(r) for r in history.derived_tile_length_layer(spark, full, "roads", table).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_length_changes(rows, blobs)


def test_length_changes_by_source(spark, catalog):
    rows, blobs = catalog
    notes = ["a=1;source=x;source=y", "source=", None, "resource=z;b", "source=x"]
    contents, expected = contents_of(blobs), {}
    frame = spark.createDataFrame([(*r[:5], notes[r[2] % 5]) for r in rows], "layer string, tile_id string, version long, data_handle string, deleted boolean, meta string")
    for tile in {r[1] for r in rows}:
        length = 0.0
        for _, _, version, handle, deleted, _ in sorted({r for r in rows if r[1] == tile}, key=lambda r: r[2]):
            name = {0: "x", 1: "", 4: "x"}.get(version % 5)
            after = 0.0 if deleted else sum(s[1] for s in contents[handle]) if handle in contents else length
            old = expected.get(name, (0, 0, 0.0, 0.0))
            expected[name] = (old[0] + 1, old[1] + (not deleted and handle not in contents), old[2] + max(after - length, 0), old[3] + max(length - after, 0))
            length = after
    got = {r.source: tuple(r)[1:] for r in history.length_change_by_source(frame, payloads(spark, blobs), "roads").collect()}
    assert got == expected


def write_in_order(spark, rows, source, files):
    """The listing as files in order of arrival, one for each micro-batch."""
    rows = sorted(rows, key=lambda r: (r[5], r[2]))
    for i in range(files):
        listing(spark, rows[len(rows) * i // files : len(rows) * (i + 1) // files]).coalesce(1).write.mode("append").parquet(source)


def test_alerts_do_not_depend_on_batches_and_restarts(spark, catalog, tmp_path):
    rows, blobs = catalog
    contents, expected, kept = contents_of(blobs), set(), {}
    for _, tile, version, handle, _, _ in sorted(rows, key=lambda r: (r[5], r[2])):
        old_version, old = kept.get(tile, (-1, None))
        if version > old_version:
            total = sum(s[1] for s in contents[handle]) if handle in contents else None
            if None not in (old, total) and abs(total - old) > 0.2 * abs(old):
                expected.add((tile, version, old_version, old, total))
            kept[tile] = version, total
    assert expected
    for files in (1, 4):
        source, out, checkpoint = (str(tmp_path / f"{name}{files}") for name in ("source", "out", "checkpoint"))
        write_in_order(spark, rows, source, files)
        follow = lambda: [tuple(r) for r in change_alerts.tile_total_change_alerts(spark, source, payloads(spark, blobs), "roads", out, checkpoint).collect()]
        got = follow()
        assert len(got) == len(set(got)) and set(got) == expected
        write_in_order(spark, rows[:10], source, 1)  # replayed rows after a restart
        assert sorted(follow()) == sorted(got)


def test_kept_rows_need_no_python_for_each_tile(spark):
    rows = spark.createDataFrame([("1", 2, False, "b", None), ("1", 1, False, "a", None), ("1", 1, False, "a", None), ("2", 3, True, None, None)],
                                 "tile_id string, version long, deleted boolean, data_handle string, received_at timestamp")
    earlier = spark.createDataFrame([("1", 0, "z", None, None), ("2", 3, "y", None, None)], change_alerts.KEPT)
    kept = change_alerts.kept_rows(rows, earlier)
    assert sorted(map(tuple, kept.collect())) == [("1", 1, "a", 0, "z"), ("1", 2, "b", 1, "a")]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_empty_layer(spark, tmp_path):
    root = write_catalog(spark, str(tmp_path), [("roads", "16", 0, "h", False)], [("h", encode([]))])
    assert history.segment_history_table(spark, root, "absent").count() == 0
    assert history.derived_tile_length_layer(spark, root, "absent").count() == 0
    assert [tuple(r) for r in history.derived_tile_length_layer(spark, root, "roads").collect()] == [("16", 0, False, 0, 0.0)]
