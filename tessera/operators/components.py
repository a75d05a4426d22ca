"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path


def _stored(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "components", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, label) for each node in ``links`` (a, b): the least node that links lead to.

    Each node first takes the least among itself and its neighbours. Only links
    between nodes that then differ are followed further, as links between what the
    nodes took; so a large group of nodes with common neighbours is joined once.
    """
    nodes = _stored(_both_ways(links).groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    ends = (links.join(nodes.select(F.col("node").alias("a"), F.col("label").alias("first")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("label").alias("second")), "b"))
    rest = _stored(ends.where("first <> second")
                   .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b")).distinct())
    if rest.isEmpty():
        return nodes
    further = _spread(rest).select(F.col("node").alias("label"), F.col("label").alias("least"))
    return nodes.join(further, "label", "left").select("node", F.coalesce("least", "label").alias("label"))


def _both_ways(links: DataFrame) -> DataFrame:
    return (links.select(F.col("a").alias("node"), F.col("b").alias("other"))
            .union(links.select(F.col("b").alias("node"), F.col("a").alias("other"))))


def _spread(links: DataFrame) -> DataFrame:
    """What ``components`` gives, in passes over all ``links``.

    In each pass every node takes the least label among itself and its
    neighbours, then the label of that label, so the number of passes grows with
    the logarithm of a component's width. Passes go on until nothing changes; each
    is stored in the shared folder, so a lost executor costs one pass at most.
    """
    both = _stored(_both_ways(links))
    labels = _stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "label"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = _stored(nearer.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
