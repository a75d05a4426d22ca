"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's checkpoint folder and read it back.

    Later steps start from files that every executor can read, so neither a
    lost executor nor a second use runs the steps before again.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document: crc32 of its id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(label, text) of about ``rows`` labelled documents at most, chosen by a hash of the id.

    ``docs`` (doc_id, text) and ``labels`` (doc_id, ``label``) may repeat rows and
    hold nulls; documents without a label are left out, and equal texts count
    once. The bound lets the labels be broadcast and a model be fitted on the driver.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    total = labels.count()
    if total > rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * rows / total))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(labels), "doc_id")
            .select("label", "text").distinct())


def ranked(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """``df`` with each row's position, from 0, in the given order over all rows.

    Rows are sorted in ranges, one range a task; only the number of rows of each
    range is brought together.
    """
    placed = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_range", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "ranked")
    return (placed.join(ranges_before(placed.groupBy("_range").agg(F.count("*").alias("_n"))), "_range")
            .withColumn(name, F.col("_row") + F.col("_before")).drop("_range", "_row", "_before"))


def ranges_before(sizes: DataFrame) -> DataFrame:
    """(_range, _before): what all earlier ranges of ``sizes`` (_range, _n) hold together.

    There is one row for each task that made a range, so one window takes them all.
    """
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
