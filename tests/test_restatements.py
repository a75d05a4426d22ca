"""Published totals against snapshots made anew in each round."""

from __future__ import annotations


import pytest

from tessera.plans import restatements

from builders import contents_of, expected_snapshot, listing, payloads, random_catalog, versions
from test_second_runs import write_catalog

LAST = 7


@pytest.mark.parametrize("seed", [1, 4])
def test_publications_equal_snapshots_of_each_round(spark, tmp_path, seed):
    rows, blobs = random_catalog(seed)
    contents, expected, before = contents_of(blobs), {}, {}
    for at in range(LAST + 1):
        known = [r for r in rows if at == LAST or r[5] <= 28 * (at + 1)]
        for version in range(at + 1):
            live = {t: h for t, (_, h) in expected_snapshot(version, known).items()}
            if version == at or live != before.get(version):
                bad = sum(h not in contents for h in live.values())
                total = None if bad else pytest.approx(sum(s[1] for h in live.values() for s in contents[h]))
                expected[at, version] = (len(live), bad, total)
            before[version] = live
    assert len(expected) > LAST + 3
    got = {tuple(r)[:2]: tuple(r)[2:] for r in restatements.restated_totals(listing(spark, rows), payloads(spark, blobs), versions(spark, LAST + 1), "roads").collect()}
    assert got == expected


def test_a_rerun_adds_new_rounds_only(spark, tmp_path):
    rows, blobs = random_catalog(2)
    root, table = write_catalog(spark, str(tmp_path / "c"), rows, blobs), str(tmp_path / "table")
    first = sorted(map(str, restatements.published_total_restatements(spark, root, "roads", table).collect()))
    again = sorted(map(str, restatements.published_total_restatements(spark, root, "roads", table).collect()))
    assert first == again and first
