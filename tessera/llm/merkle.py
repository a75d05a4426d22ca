"""A Merkle manifest of documents: digests that prove a document belongs to the dataset, unchanged.

Each language has a tree over its documents' digests, in order of doc_id, and the
trees' roots are the leaves of a last tree. Its root stands for the whole dataset.
Of each tree only every third level is stored. A proof needs the levels between
as well: they are made again from the stored nodes below them, 512 at a time, and
dropped once the proofs are out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved

CHILDREN = 8
LEVELS = 3  # from one stored level to the next
SPAN = CHILDREN**LEVELS  # stored nodes below one of the next stored level
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before: string, after: string>>"


def digest(*values: Column | str) -> Column:
    """SHA-256 of the values' texts, each after its length in bytes and a colon; a null is a mere ``-``."""
    def framed(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def parents(nodes: Sequence[str]) -> list[str]:
    """The next level: one digest for each eight nodes in a row, or for as many as are left."""
    return [sha256("".join(nodes[i : i + CHILDREN]).encode()).hexdigest() for i in range(0, len(nodes), CHILDREN)]


def subtree(nodes: Sequence[str], size: int) -> list[Sequence[str]]:
    """All levels from stored ``nodes`` up to the next stored one, in a tree whose stored level has ``size`` nodes.

    A tree ends with the level that has a single node.
    """
    levels = [nodes]
    while len(levels) <= LEVELS and (size > SPAN or len(levels[-1]) > 1):
        levels.append(parents(levels[-1]))
    return levels


def siblings(levels: list[Sequence[str]], i: int) -> list[tuple[str, str]]:
    """For each level below the top: the nodes before and after the one above node ``i`` that share its parent."""
    found = []
    for nodes in levels[:-1]:
        start = i // CHILDREN * CHILDREN
        found.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + CHILDREN])))
        i //= CHILDREN
    return found


def write_tree(leaves: DataFrame, path: str) -> int:
    """Write the trees over ``leaves`` (tree, position, node, row) to ``path``, and return how many levels are stored.

    Each value of ``tree`` (a text) has its own tree, whose leaves are ordered by
    ``position`` and then by node. ``row`` is kept beside each leaf.
    """
    spark, order = leaves.sparkSession, ["tree", "position", "node"]
    # The leaves are written first, as ordering them by ranges reads them twice.
    ordered = (saved(leaves, "leaves").repartitionByRange(*order).sortWithinPartitions(*order)
               .select("tree", "node", "row", F.spark_partition_id().alias("range"),
                       F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")))
    ordered.write.parquet(f"{path}/leaves")
    stored = spark.read.schema(ordered.schema).parquet(f"{path}/leaves")
    # One row for each tree in each range, so a window over a tree is small, however many leaves it has.
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    (stored.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
     .select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("size"))
     .write.parquet(f"{path}/ranges"))

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = batch.column("nodes"), batch.column("size").to_pylist()
            top = [subtree(nodes[i].values.field("node").to_pylist(), size)[-1][0] for i, size in enumerate(sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), pa.array([-(-s // SPAN) for s in sizes], pa.int64()),
                                              pa.array(top, pa.string())], ["tree", "place", "size", "node"])

    level = 0
    while (read_level(spark, path, level).agg(F.max("size")).first()[0] or 1) > 1:
        blocks(read_level(spark, path, level).withColumn("row", F.lit(None).cast("int"))).mapInArrow(tops, NODES).write.parquet(f"{path}/level-{LEVELS * (level + 1)}")
        level += 1
    return level + 1


NODES = "tree string, place long, size long, node string"


def read_level(spark: SparkSession, path: str, level: int) -> DataFrame:
    """(tree, place, size, node, row) of a stored level, counted from the leaves, which alone have a ``row``."""
    if level:
        return spark.read.schema(NODES).parquet(f"{path}/level-{LEVELS * level}").withColumn("row", F.lit(None).cast("int"))
    return (spark.read.parquet(f"{path}/leaves").join(spark.read.parquet(f"{path}/ranges"), ["tree", "range"])
            .select("tree", (F.col("at") + F.col("offset")).alias("place"), "size", "node", "row"))


def blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, nodes): the nodes below each one of the next stored level, at most 512, in order."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "node", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))
    return (nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("block"))
            .agg(F.first("size").alias("size"), in_order.alias("nodes")))


def tree_proofs(spark: SparkSession, path: str, levels: int, above: DataFrame) -> DataFrame:
    """Each leaf (node, row) with its siblings up to its tree's root and on to those ``above`` it.

    ``above`` (tree, place, siblings, roots) has what follows a tree's root, at place 0.
    """
    names = ["tree", "place", "siblings", "roots", "node", "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                nodes = batch.column("nodes")[b].values
                up = subtree(nodes.field("node").to_pylist(), batch.column("size")[b].as_py())
                higher = [(s["before"], s["after"]) for s in batch.column("siblings")[b].as_py()]
                pairs = [pair for i in range(len(nodes)) for pair in siblings(up, i) + higher]
                before, after = (pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
                ends = pa.array([i * len(pairs) // len(nodes) for i in range(len(nodes) + 1)], pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([before, after], ["before", "after"]))
                same = pa.array([b] * len(nodes))
                columns = [batch.column("tree").take(same), nodes.field("place"), lists, batch.column("roots").take(same),
                           nodes.field("node"), nodes.field("row")]
                yield pa.RecordBatch.from_arrays(columns, names)

    for level in reversed(range(levels)):
        joined = blocks(read_level(spark, path, level)).join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        schema = (joined.select("tree", F.col("block").alias("place"), "siblings", "roots", F.explode("nodes").alias("n"))
                  .select(*names[:4], "n.node", "n.row").schema)
        above = joined.mapInArrow(run, schema)
        if level:
            above = above.drop("node", "row")
    return above


def write_manifest(docs: DataFrame, path: str, keep: Sequence[str] = ()) -> None:
    """Write the manifest of ``docs`` (doc_id, source, lang, n_chars, text) to the new folder ``path``.

    A null language comes first and has a tree of its own. Repeated rows are leaves
    of their own, and rows that share an id are ordered by digest. An empty table
    gives a manifest without proofs. Columns named in ``keep`` are stored beside the
    leaves; others do not matter.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col("doc_id").alias("position"), digest(*FIELDS).alias("node"), F.struct("doc_id", "lang", *keep).alias("row"))
    levels = write_tree(rows, f"{path}/documents")
    roots = read_level(docs.sparkSession, f"{path}/documents", levels - 1)
    top = write_tree(roots.select(F.lit("").alias("tree"), F.col("tree").alias("position"), "node", F.struct("tree").alias("row")), f"{path}/languages")
    docs.sparkSession.createDataFrame([(levels, top)], "documents int, languages int").coalesce(1).write.parquet(f"{path}/levels")


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """The proof of each document in the manifest: doc_id, lang, kept columns, leaf, subroot, root, siblings.

    ``siblings`` has, for each level from the leaf to the root, the digests before and
    after the document's own node that are hashed with it.
    """
    levels = spark.read.parquet(f"{path}/levels").first()
    root = read_level(spark, f"{path}/languages", levels.languages - 1).select(
        "tree", "place", F.expr(f"cast(array() as {SIBLINGS})").alias("siblings"), F.struct(F.col("node").alias("root")).alias("roots"))
    languages = tree_proofs(spark, f"{path}/languages", levels.languages, root).select(
        "row.tree", F.lit(0).cast("long").alias("place"), "siblings", F.struct(F.col("node").alias("subroot"), "roots.root").alias("roots"))
    return (tree_proofs(spark, f"{path}/documents", levels.documents, languages)
            .select("row.*", F.col("node").alias("leaf"), "roots.*", "siblings"))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def verified(proofs: DataFrame, received: Column) -> DataFrame:
    """``proofs`` with the root that the digest ``received`` leads to, and whether that is the manifest's."""
    return (proofs.withColumn("folded_root", folded(received, F.col("siblings")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
