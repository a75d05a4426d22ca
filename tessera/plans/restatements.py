"""Published totals of a layer, restated when late rows change what an earlier version holds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import session
from tessera.operators import payloads as P
from tessera.operators import snapshot as S
from tessera.plans.tables import append_new
from tessera.sources.catalog import Catalog

SUMS = ["tiles", "bad", "total", "changed"]


def with_round(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """``rows`` with ``round``: the first version before whose successor's commit they arrived, or else the last version."""
    in_order = Window.orderBy("version")  # the catalog's versions, a small table
    deadlines = versions.select("version", F.lead("committed_at").over(in_order).alias("deadline"))
    all_rounds = deadlines.agg(F.array_sort(F.collect_list(F.struct("version", "deadline"))).alias("_rounds"))
    in_time = F.filter("_rounds", lambda r: r["deadline"].isNull() | (F.col("received_at") <= r["deadline"]))
    return S.attach_row(rows, all_rounds).withColumn("round", in_time[0]["version"]).drop("_rounds")


def tile_corners(changes: list[dict], sums: dict[tuple[int, int], list[float]]) -> None:
    """Add one tile's share to ``sums``, whose running totals over rounds and versions give each round's snapshots.

    From the round in which a change is known, it holds for the versions from its own
    to that of the next known change. ``changed`` counts, within a round, the tiles
    that a version holds otherwise than in the round before.
    """
    rounds, before = sorted({c["round"] for c in changes}), []
    for at in rounds:
        known = sorted((c for c in changes if c["round"] <= at), key=lambda c: c["version"])
        for sign, chain in ((-1, before), (1, known)):
            for change, following in zip(chain, [*chain[1:], None], strict=False):
                for edge, end in ((sign, change), (-sign, following)):
                    if end is not None and change["live"]:
                        own = sums[at, end["version"]]
                        own[0] += edge
                        own[1] += edge * change["bad"]
                        own[2] += edge * (change["total"] or 0.0)
        state, old, new = False, None, None
        for version in sorted({c["version"] for c in known}):
            old = next((c for c in before if c["version"] == version), old)
            new = next((c for c in known if c["version"] == version), new)
            content = [None if c is None or not c["live"] else (c["data_handle"],) for c in (old, new)]
            if (content[0] != content[1]) != state:
                state = not state
                sums[at, version][3] += 1 if state else -1
        before = known


def restated_totals(listing: DataFrame, payloads: DataFrame, versions: DataFrame, layer: str) -> DataFrame:
    """What each round publishes: round, version, n_tiles, bad_tiles, total.

    There is one round for each catalog version. It knows the rows that arrived before the
    next version's commit (the last one knows all), and publishes its own version and
    earlier ones whose tiles or handles late rows have changed. ``total`` is null
    while a version has live tiles that cannot be read.
    """
    rows = listing.where(F.col("layer") == layer).select("tile_id", "version", "data_handle", "deleted", "received_at").distinct()
    changes = P.attach_summaries(with_round(rows, versions), payloads, fail=False)
    state = F.struct("version", "round", "data_handle", (~F.col("deleted")).alias("live"), F.col("fault").isNotNull().cast("int").alias("bad"),
                     F.col("tile_total").alias("total"))
    tiles = changes.groupBy("tile_id").agg(F.collect_list(state).alias("changes"))  # a tile has one for each version at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list[float]] = defaultdict(lambda: [0, 0, 0.0, 0])
        for batch in batches:
            for own in batch.column("changes"):
                tile_corners(own.as_py(), sums)
        columns = list(zip(*((*key, *map(float, own)) for key, own in sums.items()), strict=True)) or [[]] * 6
        kinds = [pa.int64()] * 2 + [pa.float64()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["round", "version", *SUMS])

    corners = tiles.select("changes").mapInArrow(run, "round long, version long, " + ", ".join(f"{n} double" for n in SUMS)) \
        .groupBy("round", "version").agg(*[F.sum(n).alias(n) for n in SUMS])
    # From here on there is one row for each pair of catalog versions at most.
    pairs = S.layer_version_grid(versions.select(F.col("version").alias("layer")), versions).withColumnRenamed("layer", "round")
    by_version, by_round = Window.partitionBy("round").orderBy("version"), Window.partitionBy("version").orderBy("round")
    grid = pairs.join(corners, ["round", "version"], "left").select("round", "version", *[F.sum(F.coalesce(n, F.lit(0.0))).over(by_version).alias(n) for n in SUMS])
    grid = grid.select("round", "version", "changed", *[F.sum(n).over(by_round).alias(n) for n in SUMS[:3]])
    published = (F.col("version") == F.col("round")) | (F.col("version") < F.col("round")) & (F.col("changed") > 0)
    return grid.where(published).select("round", "version", F.col("tiles").cast("long").alias("n_tiles"), F.col("bad").cast("long").alias("bad_tiles"),
                                        F.when(F.col("bad") == 0, F.col("total")).alias("total"))


def published_total_restatements(spark: SparkSession, root: str, layer: str = "road-topology", table: str | None = None) -> DataFrame:
    """Publish the totals of ``layer`` round by round, and return all publications.

    Publications made before stay as they are; a later run adds those of new rounds.
    """
    catalog, path = Catalog(spark, root), table or session.stored_path(spark, "published_totals", root, layer)
    totals = restated_totals(catalog.listing(), catalog.payloads(), catalog.versions(), layer)
    append_new(spark, totals, path, ["round", "version"], partition_by=["round"])
    return spark.read.schema(totals.schema).parquet(path).select(*totals.columns)
