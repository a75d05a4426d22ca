"""Quality reports against reference SQL, on the small and the odd catalog."""

import math
from importlib import resources

import pytest

from tessera.operators import quality as Q
from tessera.sources.catalog import Catalog

from conftest import duckdb_catalog, rows_of

CASES = [
    ("late_listing_rows", lambda c: Q.late_listing_rows(c.listing(), c.versions()),
     ["layer", "tile_id", "version"]),
    ("orphan_payloads", lambda c: Q.orphan_payloads(c.listing(), c.payloads()), ["data_handle"]),
    ("commit_timeline", lambda c: Q.commit_timeline(c.listing(), c.versions()), ["version"]),
    ("listing_quality_report", lambda c: Q.listing_quality_report(c.listing(), c.versions()), ["layer"]),
]


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime().replace(tzinfo=None)
    if hasattr(b, "tzinfo") and b is not None and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("name,fn,key", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_against_reference_sql(spark, data_dir, name, fn, key, sf):
    folder = f"{data_dir}/{sf}"
    sql = resources.files("tessera.operators").joinpath(f"sql/{name}.sql").read_text()
    expected = duckdb_catalog(folder).execute(sql).fetchdf().to_dict("records")
    expected = sorted(expected, key=lambda r: tuple(str(r[k]) for k in key))
    got = rows_of(fn(Catalog(spark, folder)), key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for k in e:
            assert same(e[k], g[k]), (k, e, g)
