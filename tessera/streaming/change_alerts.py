"""Alerts from the listing stream when a tile's total length jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import payloads as P
from tessera.streaming.listing_stream import committed_batches, read_listing_stream, run_available

ALERT = "tile_id string, version bigint, old_version bigint, old_total double, new_total double"
KEPT = "tile_id string, version bigint, data_handle string, old_version bigint, old_handle string"


def kept_rows(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each of ``rows`` that becomes its tile's kept row, the one with the greatest version so far, and the row it replaces.

    ``rows`` (tile_id, version, deleted, data_handle, received_at) are taken in order of
    arrival, after those that were kept ``earlier``. A deleted tile has a null handle, and a
    tile's first row a null ``old_version``.
    """
    live = F.when(~F.col("deleted"), F.col("data_handle")).alias("data_handle")
    every = rows.select("tile_id", "version", live, "received_at", F.lit(True).alias("new")).union(
        earlier.select("tile_id", "version", "data_handle", F.lit(None).cast("timestamp"), F.lit(False)))
    arrival = Window.partitionBy("tile_id").orderBy("new", F.asc_nulls_last("received_at"), "version")
    greatest = F.max("version").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    kept = every.withColumn("greatest", greatest).where(F.col("version") > F.coalesce("greatest", F.lit(-1)))
    # Kept rows have rising versions, so the one before is the one replaced.
    return kept.withColumn("old_handle", F.lag("data_handle").over(arrival)).where("new") \
        .select("tile_id", "version", "data_handle", F.col("greatest").alias("old_version"), "old_handle")


def length_alerts(replaced: DataFrame, payloads: DataFrame, ratio: float) -> DataFrame:
    """The rows of ``replaced`` whose blob's total differs from the old one's by more than ``ratio`` of it."""
    key = ["tile_id", "version", "old_version"]
    both = F.explode(F.array(F.struct(F.lit(False).alias("old"), "data_handle"),
                             F.struct(F.lit(True).alias("old"), F.col("old_handle").alias("data_handle")))).alias("b")
    totals = P.attach_summaries(replaced.select(*key, both).select(*key, "b.*"), payloads, fail=False)
    per_row = totals.groupBy(*key).agg(F.max(F.when(F.col("old"), F.col("tile_total"))).alias("old_total"),
                                       F.max(F.when(~F.col("old"), F.col("tile_total"))).alias("new_total"))
    return per_row.where(F.abs(F.col("new_total") - F.col("old_total")) > F.lit(ratio) * F.abs("old_total"))


def tile_total_change_alerts(spark: SparkSession, source: str, payloads: DataFrame, layer: str, out: str, checkpoint: str,
                             ratio: float = 0.2, files_per_batch: int = 1) -> DataFrame:
    """Follow the listing in ``source`` and return all alerts so far: tile_id, version, old_version, old_total, new_total.

    The stream's checkpoint holds its position, and ``out`` the rows that each
    micro-batch kept. A blob never changes, so the kept handle stands for the kept
    total; blobs are decoded only when one replaces another, not when tiles first
    arrive. Each micro-batch writes its own folders, which a replay replaces, so no
    alert is lost or repeated. Files must arrive in the order of ``received_at``;
    within a micro-batch, rows are put in order.
    """
    def store(rows: DataFrame, batch_id: int) -> None:
        before = [f"{out}/kept/batch={i}" for i in committed_batches(spark, f"{out}/kept") if i < batch_id]
        earlier = spark.read.schema(KEPT).parquet(*before) if before else spark.createDataFrame([], KEPT)
        landed = f"{out}/kept/batch={batch_id}"
        kept_rows(rows, earlier).write.mode("overwrite").parquet(landed)
        replaced = spark.read.schema(KEPT).parquet(landed).where("data_handle is not null and old_handle is not null")
        length_alerts(replaced, payloads, ratio).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")

    rows = read_listing_stream(spark, source, files_per_batch).where(F.col("layer") == layer) \
        .select("tile_id", "version", "deleted", "data_handle", "received_at")
    run_available(rows.writeStream.outputMode("append").foreachBatch(store), checkpoint)
    batches = [f"{out}/alerts/batch={i}" for i in committed_batches(spark, f"{out}/alerts")]
    return spark.read.schema(ALERT).parquet(*batches) if batches else spark.createDataFrame([], ALERT)
