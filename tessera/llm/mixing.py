"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. A document enters the mix with its
source's target divided by the source's size: whole copies first, then one more
copy with the probability that is left. The cube method settles these
probabilities to 0 or 1 so that the words and the documents taken from a source
stay at their expected totals: it moves the probabilities of three documents at
a time along the one direction that changes neither total, until one of them is
settled. A few documents of each group stay open; they form the groups of the
next pass, and the last few of a source are settled together.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ranked, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources in order, again and again
SHARE = 1.5  # words of the mix for each word of the corpus
MOST_REPEATS = 2.0
GROUP = 2_000  # documents settled together in one pass
OPEN = 12  # of them, those that may be open at a time


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_rank, source_size, target) for the words of ``sizes`` (source, size).

    Sources in code point order, null last, share SHARE of all words by WEIGHTS.
    A target stops at MOST_REPEATS times its source's size, and what it leaves
    is shared among the others by weight until no target is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = saved(ranked(totals, F.asc_nulls_last("source"), name="source_rank")
                    .withColumn("weight", F.get(weights, (F.col("source_rank") % len(WEIGHTS)).cast("int"))), "sources")
    level, full, limit = 0.0, -1, F.col("source_size") * MOST_REPEATS
    while True:
        over = limit <= F.col("weight") * level
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(over, limit)).alias("fixed"),
                          F.sum(F.when(~over, F.col("weight"))).alias("weight"), F.count(F.when(over, 1)).alias("full")).first()
        if row.full == full or not row.weight:
            break
        full, level = row.full, (SHARE * row.all - (row.fixed or 0.0)) / row.weight
    return sources.select("source", "source_rank", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def settle(units: list[list], draw: float) -> None:
    """Move the chances of three ``units`` [chance, weight, ...] until one is 0 or 1.

    Neither the expected weight nor the expected number of units changes.
    """
    a, b, c = (u[1] for u in units)
    way = (b - c, c - a, a - b)
    if not any(way):
        way = (1.0, -1.0, 0.0)
    up = min((1 - u[0]) / w if w > 0 else u[0] / -w for u, w in zip(units, way, strict=True) if w)
    down = min(u[0] / w if w > 0 else (1 - u[0]) / -w for u, w in zip(units, way, strict=True) if w)
    step = up if draw * (up + down) < down else -down
    for u, w in zip(units, way, strict=True):
        u[0] += step * w
        if min(u[0], 1 - u[0]) < 1e-9:
            u[0] = float(round(u[0]))


def land(units: list[list]) -> None:
    """Settle the last few units at once: the least change of weight that moves their number by at most one."""
    if not units:
        return
    ends = np.array(list(itertools.product((0.0, 1.0), repeat=len(units))))
    moves = ends - [u[0] for u in units]
    weight = np.abs(moves @ np.array([u[1] for u in units]))
    best = np.argmin(np.where(np.abs(moves.sum(axis=1)) <= 1, weight, np.inf))
    for u, end in zip(units, ends[best].tolist(), strict=True):
        u[0] = end


def fly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the chances of sorted groups, holding at most OPEN open documents at a time.

    The largest documents come first, so that most of what stays open at last is small.
    """
    held, group, last, random = [], None, False, None
    names = ["chance", "weight", "doc_id", "source_rank", "size", "rows"]

    def batch_of(units: list[list]) -> pa.RecordBatch:
        columns = list(zip(*units, strict=True)) or [[]] * len(names)
        types = [schema.field(n).type for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        schema, done = batch.schema, []
        columns = [batch.column(n).to_pylist() for n in [*names, "part", "last"]]
        for *unit, part, is_last in zip(*columns, strict=True):
            if group != (unit[3], part):
                if last:
                    land(held)
                done += held
                held, group, last = [], (unit[3], part), is_last
                random = np.random.default_rng([unit[3], part])
            if unit[0] in (0, 1):
                done.append(unit)
                continue
            held.append(unit)
            if len(held) == OPEN:
                settle(held[:3], random.random())
                done += [u for u in held if u[0] in (0, 1)]
                held = [u for u in held if u[0] not in (0, 1)]
        yield batch_of(done)
    if last:
        land(held)
    if held:
        yield batch_of(held)


def mix(docs: DataFrame) -> DataFrame:
    """How often each document enters the mix: (doc_id, source, size, source_size, target, copies, taken).

    ``docs`` has doc_id, text and source. There is one result row per input row;
    rows that agree in id, source and size are settled alike. ``size`` counts
    words, ``target`` is the source's, and ``taken`` is ``copies`` times ``size``.
    A null source is a source of its own; a null text has no words. Sources
    without words have the target 0. Reruns agree.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Tables with a row for each source are saved, so that Spark knows their size and broadcasts them if they are small.
    shares = targets.withColumn("whole", F.floor(ratio + 1e-9)).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    shares = saved(shares, "shares")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    still = saved(units.alias("u").join(shares.alias("s"), F.expr("u.source <=> s.source"))
                  .select("chance", (F.col("size") * F.col("rows")).cast("double").alias("weight"), "doc_id", "source_rank", "size", "rows"),
                  "chances")
    schema, settled = still.schema, []
    while not still.isEmpty():
        parts = saved(still.groupBy("source_rank").agg(F.ceil(F.count("*") / GROUP).alias("parts")), "parts")
        dealt = (still.join(parts, "source_rank")
                 .withColumn("part", F.pmod(F.xxhash64("doc_id", "size", F.lit(len(settled))), "parts"))
                 .withColumn("last", F.col("parts") == 1).drop("parts"))
        flown = saved(dealt.repartition("source_rank", "part").sortWithinPartitions("source_rank", "part", F.desc("weight"), "doc_id")
                      .mapInArrow(fly, schema), "flight")
        settled.append(flown.where("chance in (0, 1)"))
        still = flown.where("chance not in (0, 1)")
    rows = functools.reduce(DataFrame.union, settled, still)
    copies = (F.col("whole") + F.col("chance_taken")).cast("long")
    return (rows.select(F.explode(F.array_repeat("chance", F.col("rows").cast("int"))).alias("chance_taken"), "doc_id", "source_rank", "size")
            .join(shares, "source_rank")
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the targets: each row as often as ``mix`` takes it, or not at all.

    All columns stay, whatever they are called.
    """
    copies = mix(docs).select(F.struct("doc_id", "source", "size").alias("unit"), "copies").where("copies > 0").distinct()
    doc = docs.select(F.struct("*").alias("doc"))
    return (doc.join(copies, F.expr("doc.doc_id <=> unit.doc_id and doc.source <=> unit.source")
                     & (word_count(F.col("doc.text")) == F.col("unit.size")))
            .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .select("doc.*"))
