"""Shared fixtures: a local Spark session and the catalog folders used by tests.

The folder holding the sf0.001, sf0.01 and sf0.1 catalogs comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_catalog(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "tessera-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duckdb_catalog(folder: str):
    """A DuckDB connection with the catalog tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tile_listing", "tile_payloads", "map_layers", "catalog_versions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def rows_of(df, key):
    """Collected rows as dicts sorted by ``key`` columns."""
    return sorted((r.asDict() for r in df.collect()), key=lambda r: tuple(str(r[k]) for k in key))
