"""Read the four catalog tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas

TABLES = {
    "tile_listing": schemas.LISTING,
    "tile_payloads": schemas.PAYLOADS,
    "map_layers": schemas.LAYERS,
    "catalog_versions": schemas.VERSIONS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one catalog table at ``path`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(path)


@dataclass(frozen=True)
class Catalog:
    """A catalog stored as ``<root>/<table>.parquet`` files or folders."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def listing(self) -> DataFrame:
        return self.table("tile_listing")

    def payloads(self) -> DataFrame:
        return self.table("tile_payloads")

    def layers(self) -> DataFrame:
        return self.table("map_layers")

    def versions(self) -> DataFrame:
        return self.table("catalog_versions")
