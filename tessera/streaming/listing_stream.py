"""Structured Streaming views of the listing change log.

The listing arrives as files of change rows, in any number of micro-batches,
with replayed copies and late rows. Every job here is exactly-once across
restarts: Spark's checkpoint holds the stream position and the keyed state
(per-tile maxima, seen keys), and each micro-batch's writes go to a folder
named by its batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.

State is chosen by version, never by arrival: the per-tile maximum of
(version, deleted, handle) is idempotent under replays and ignores late rows
of older versions, so the final state does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas, session
from tessera.operators import payloads as P
from tessera.operators.quality import next_commits


def _kept() -> F.Column:
    return F.struct("version", "deleted", "data_handle")


def read_listing_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The listing files under ``source`` as a stream, a few files per micro-batch."""
    return spark.readStream.schema(schemas.LISTING).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(source)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed ``batch=<id>`` folder under ``root`` (empty when none)."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch={ids[-1]}")


def _table_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    ids = [i for i in committed_batches(spark, root) if i < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch={ids[-1]}")


def run_available(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


SNAPSHOT_STATE = "tile_id string, version bigint, deleted boolean, data_handle string"


def _landed(updates: DataFrame, root: str, batch_id: int) -> DataFrame:
    """A micro-batch's updates, written once, so that later uses do not run the stateful aggregate again."""
    path = f"{root}/updates/{batch_id}"
    updates.write.mode("overwrite").parquet(path)
    return updates.sparkSession.read.schema(SNAPSHOT_STATE).parquet(path).select("tile_id", "version", "deleted", "data_handle")


def kept_rows(stream: DataFrame, layer: str) -> DataFrame:
    """Per tile of ``layer``: the change row with the greatest version seen so far."""
    return stream.where(F.col("layer") == F.lit(layer)).groupBy("tile_id").agg(F.max(_kept()).alias("s")) \
        .select("tile_id", "s.version", "s.deleted", "s.data_handle")


def stream_layer_snapshot(spark: SparkSession, source: str, layer: str, table_root: str,
                          checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep a stored snapshot table of ``layer`` current from the listing stream.

    The streaming aggregate keeps each tile's winning row in checkpointed
    state and emits the tiles it changed in each micro-batch; the batch
    replaces those tiles' rows in the stored table. Returns the live tiles
    (tile_id, version, data_handle) of the latest stored table.
    """
    def merge(updates: DataFrame, batch_id: int) -> None:
        current = _table_before(spark, table_root, batch_id, SNAPSHOT_STATE)
        updates = _landed(updates, table_root, batch_id)
        merged = current.join(updates.select("tile_id"), "tile_id", "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    updates = kept_rows(read_listing_stream(spark, source, files_per_batch), layer)
    run_available(updates.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    table = latest_table(spark, table_root, SNAPSHOT_STATE)
    return table.where(~F.col("deleted")).select("tile_id", "version", "data_handle")


TOTALS_STATE = ("tile_id string, version bigint, deleted boolean, data_handle string, "
                "bad boolean, n_segments int, tile_total double")


def stream_layer_totals(spark: SparkSession, source: str, payloads: DataFrame, layer: str,
                        table_root: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep a layer's exact total current from the listing stream.

    Each micro-batch decodes only the blobs of changes that became a tile's
    kept row; per-tile totals are stored per batch. A kept blob that is
    missing or undecodable marks its tile bad until a newer row replaces it.
    Returns one row: n_tiles, bad_tiles, n_segments and total over good tiles.
    """
    def merge(updates: DataFrame, batch_id: int) -> None:
        current = _table_before(spark, table_root, batch_id, TOTALS_STATE)
        # A replayed row is emitted again but changes nothing, so its blob is not read again.
        stored = current.select("tile_id", F.col("version").alias("stored"))
        updates = _landed(updates, table_root, batch_id).join(stored, "tile_id", "left") \
            .where(F.col("stored").isNull() | (F.col("version") > F.col("stored"))).drop("stored")
        live = updates.where(~F.col("deleted")).select("tile_id", "data_handle")
        summaries = P.attach_summaries(live, payloads, fail=False)
        fresh = updates.join(summaries.select("tile_id", "n_segments", "tile_total", "fault"), "tile_id", "left") \
            .select("tile_id", "version", "deleted", "data_handle",
                    (~F.col("deleted") & F.col("fault").isNotNull()).alias("bad"),
                    "n_segments", "tile_total")
        merged = current.join(updates.select("tile_id"), "tile_id", "left_anti").unionByName(fresh)
        merged.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    updates = kept_rows(read_listing_stream(spark, source, files_per_batch), layer)
    run_available(updates.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    live = latest_table(spark, table_root, TOTALS_STATE).where(~F.col("deleted"))
    good = ~F.col("bad")
    return live.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tiles"),
        F.count(F.when(F.col("bad"), True)).cast("bigint").alias("bad_tiles"),
        F.coalesce(F.sum(F.when(good, F.col("n_segments"))), F.lit(0)).cast("bigint").alias("n_segments"),
        F.coalesce(F.sum(F.when(good, F.col("tile_total"))), F.lit(0.0)).alias("total"))


COUNTS_STATE = "layer string, version bigint, changes bigint, deletions bigint, last_received_at timestamp"


def stream_change_counts(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Per layer and version: distinct changes, deletions and the last arrival, from the stream.

    Replayed copies are removed by streaming de-duplication on the change key
    (no watermark: a late row still counts toward its own version). The
    counts are small, so each batch stores the complete result.
    """
    def store(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    stream = read_listing_stream(spark, source, files_per_batch)
    counts = stream.dropDuplicates(["layer", "tile_id", "version"]).groupBy("layer", "version").agg(
        F.count(F.lit(1)).alias("changes"), F.count(F.when(F.col("deleted"), True)).alias("deletions"),
        F.max("received_at").alias("last_received_at"))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint)
    return latest_table(spark, table_root, COUNTS_STATE)


ALERT_COLUMNS = ["layer", "tile_id", "version", "received_at", "lateness_hours"]


def stream_late_row_alerts(spark: SparkSession, source: str, versions: DataFrame, sink: str,
                           checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Emit each distinct change that arrived after the next version's commit, once.

    A stream-static join with the catalog versions finds late rows; streaming
    de-duplication keeps replays from alerting again, and the Parquet sink
    with its checkpoint makes the output exactly-once across restarts.
    Returns everything emitted so far.
    """
    stream = read_listing_stream(spark, source, files_per_batch)
    commits = F.broadcast(next_commits(versions))
    late = stream.join(commits, "version").where(
        F.col("next_committed_at").isNotNull() & (F.col("received_at") > F.col("next_committed_at")))
    hours = (F.unix_micros("received_at") - F.unix_micros("committed_at")) / F.lit(3_600_000_000.0)
    alerts = late.select("layer", "tile_id", "version", "received_at", hours.alias("lateness_hours")) \
        .dropDuplicates(["layer", "tile_id", "version"])
    run_available(alerts.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.schema("layer string, tile_id string, version bigint, received_at timestamp, "
                             "lateness_hours double").parquet(sink)


def stream_work_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output folder, checkpoint folder) pair below the checkpoint root."""
    base = session.work_path(spark, "streams", name, unique=True)
    return f"{base}/out", f"{base}/checkpoint"
