"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is the weighted set of its five-word shingles: how often a shingle
occurs in it, times a weight that grows with the logarithm of its rarity.
Improved consistent weighted sampling draws shingles so that two documents
agree in a draw with a probability that is their weighted Jaccard similarity.
Draws are joined in bands, and each text is verified against the ends of its
bands. Texts of bands that this leaves in several groups are joined once more on
their rarest shingles, by a prefix filter that misses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.text_arrays import WordReader, mix, slices, small_batches
from tessera.operators.components import components

# Shingles found in fewer than this share of the documents count as equally
# rare. So at most (mean shingles of a document / COMMON) shingles, however
# large the corpus is, have a weight that tasks must be told.
COMMON = 0.01
BANDS, BAND_DRAWS = 12, 3  # similarity 0.8 is missed with probability 0.0002
SIMILARITY = 0.8
MERGE = 500_000  # shingles that a task reads before it merges equal ones, or twice as many as it keeps
LEFT = ["weight_left", "weight", "number_left", "number"]


class ShingleSets:
    """Reads texts as sorted sets of 32-bit shingle hashes with their counts."""

    def __init__(self) -> None:
        self.reader = WordReader()

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, str]]:
        """Arrays (text index, shingle, count), and for each text that has words its content key."""
        owner, shingle = self.reader.shingles(texts)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        keys = {}
        if len(starts):
            halves = [np.add.reduceat(mix(shingle ^ np.uint64(seed)), starts) for seed in (1, 2)]
            keys = {int(owner[s]): f"{a:016x}{b:016x}" for s, a, b in zip(starts, *halves, strict=True)}
        packed = np.sort(owner.astype(np.uint64) << np.uint64(32) | shingle >> np.uint64(32))
        new = np.flatnonzero(np.diff(packed, prepend=packed[:1] + np.uint64(1)))
        count = np.diff(new, append=len(packed))
        packed = packed[new]
        return (packed >> np.uint64(32)).astype(np.int64), packed.astype(np.uint32), count, keys


class Rarity:
    """Inverse document frequencies, from 1 for a shingle of all documents to 2 for a rare one.

    The range is narrow because a large group of near copies makes its own
    shingles common; they must still outweigh the few words that its members change.
    """

    def __init__(self, shingles: list[int], found_in: list[int], documents: int) -> None:
        order = np.argsort(np.array(shingles, np.uint32))
        self.shingles = np.append(np.array(shingles, np.uint32)[order], np.uint32(0xFFFFFFFF))
        share = np.append(np.array(found_in, float)[order] / max(documents, 1), COMMON)
        self.weights = (1 + np.log(np.clip(share, COMMON, 1)) / np.log(COMMON)).astype(np.float32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.weights[at], self.weights[-1])


def merged(shingles: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal shingles brought together, their counts added."""
    shingle, count = np.concatenate(shingles), np.concatenate(counts)
    order = np.argsort(shingle)
    shingle, count = shingle[order], count[order]
    new = np.flatnonzero(np.diff(shingle.astype(np.int64), prepend=-1))
    return shingle[new], np.add.reduceat(count, new) if len(new) else count


def frequent_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up a task's texts: (shingle, found) for each shingle that may be common, with a lower bound of its frequency.

    While it reads, it subtracts the same amount from all counts whenever too many
    shingles are left, at most a quarter of what COMMON of the texts would reach.
    At the end it subtracts up to half of that, so that shingles which were only
    read last are not given out. Shingle -1 has all that was subtracted from each
    count, and -2 the number of texts.
    """
    sets, kept, documents, read, lost = ShingleSets(), [[], []], 0, 0, 0
    held, limit = 0, MERGE

    def cut(less: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
        shingle, count = merged(*kept)
        most = int(4 * read / (COMMON * documents)) + 1
        if len(count) > most:
            less = max(less, int(np.partition(count, len(count) - most - 1)[len(count) - most - 1]))
        return shingle[count > less], count[count > less] - less, less

    for batch in small_batches(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        documents += len(texts)
        for part in slices(texts):
            _, shingle, _, _ = sets.read(texts[part])
            kept[0].append(shingle)
            kept[1].append(np.ones(len(shingle), np.int64))
            read, held = read + len(shingle), held + len(shingle)
            if held > limit:
                shingle, count, less = cut()
                kept, lost, held = [[shingle], [count]], lost + less, len(shingle)
                limit = max(MERGE, 2 * held)
    if read:
        shingle, count, less = cut(max(int(COMMON * documents / 2) - lost, 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(shingle.astype(np.int64), [-1, -2])), pa.array(np.append(count, [lost + less, documents]))],
            ["shingle", "found"])
    elif documents:
        yield pa.RecordBatch.from_arrays([pa.array([-2]), pa.array([documents])], ["shingle", "found"])


def common_shingles(docs: DataFrame) -> tuple[list[int], list[int], int]:
    """What Rarity takes: all shingles that at least the share COMMON of ``docs`` holds,
    the number of documents that hold each, and the number of documents.

    Each task gives the shingles that are frequent among its own texts. The sums
    plus all that the tasks subtracted bound each frequency from above, so no
    common shingle is lost; a second pass then counts the few candidates exactly.
    """
    texts = docs.select("text")
    sums = saved(texts.mapInArrow(frequent_shingles, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found")),
                 "shingle-summary")
    totals = {r.shingle: r.found for r in sums.where("shingle < 0").collect()}
    documents, lost = totals.get(-2, 0), totals.get(-1, 0)
    least = COMMON * documents
    candidates = np.sort(np.array([r.shingle for r in sums.where("shingle >= 0").where(F.col("found") + lost >= least)
                                   .select("shingle").collect()], np.uint32))
    if not len(candidates):
        return [], [], documents
    sent = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, wanted = ShingleSets(), sent.value
        total = np.zeros(len(wanted), np.int64)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in slices(texts):
                shingle = sets.read(texts[part])[1]
                at = np.minimum(np.searchsorted(wanted, shingle), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == shingle], minlength=len(wanted))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some].astype(np.int64)), pa.array(total[some])], ["shingle", "found"])

    exact = (texts.mapInArrow(count, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found"))
             .where(F.col("found") >= least).collect())
    return [r.shingle for r in exact], [r.found for r in exact], documents


class Sampler:
    """Draws shingles from weighted sets, alike for alike sets."""

    def __init__(self) -> None:
        random = np.random.default_rng(8)
        self.rate = random.gamma(2, 1, 1 << 16).astype(np.float32)
        self.cost = np.log(random.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.seeds = random.integers(1, 1 << 62, BANDS * BAND_DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, starts: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One row of band values for each set; ``starts`` has where the sets begin."""
        level = np.log(weight).astype(np.float32)
        low = np.uint64(0xFFFF)
        wide = mix(shingle.astype(np.uint64) + np.uint64(1))
        out = np.zeros((len(starts), BANDS), np.uint64)
        for k, seed in enumerate(self.seeds):
            bits = wide * seed
            bits ^= bits >> np.uint64(31)
            rate = self.rate[bits & low]
            shift = (bits >> np.uint64(16) & low).astype(np.float32) / np.float32(1 << 16)
            step = np.floor(level / rate + shift)
            value = self.cost[bits >> np.uint64(32) & low] - rate * (step - shift + 1)
            # A float's bits order as the float does once negative values are turned round.
            order = value.view(np.int32).astype(np.int64)
            order = np.where(order < 0, -(order & 0x7FFFFFFF), order) + (1 << 31)
            drawn = (wide + step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            least = np.minimum.reduceat(order.astype(np.uint64) << np.uint64(32) | drawn, starts)
            band = out[:, k // BAND_DRAWS]
            band[:] = mix(band * np.uint64(31) + (least & np.uint64(0xFFFFFFFF)) + np.uint64(1))
        return out


def likeness(a: bytes, b: bytes, rare: Rarity) -> float:
    """Similarity of two stored sets, each a sorted run of shingles, repeated as often as they occur.

    This is the weighted Jaccard similarity, or the plain one if that is greater:
    texts that share most of their shingles are near copies however common these are.
    """
    x, nx = np.unique(np.frombuffer(a, np.uint32), return_counts=True)
    y, ny = np.unique(np.frombuffer(b, np.uint32), return_counts=True)
    shared, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = float((np.minimum(nx[i], ny[j]) * rare(shared)).sum())
    weighted = both / (float((nx * rare(x)).sum()) + float((ny * rare(y)).sum()) - both)
    return max(weighted, len(shared) / (len(x) + len(y) - len(shared)))


def rarest(stored: bytes, shared: np.ndarray, found_in: np.ndarray, rare: Rarity, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a stored set by which every set that reaches ``similarity`` can be found.

    ``shared`` are its shingles that other sets have too, ``found_in`` the number
    of sets with each. In order of that number, two similar sets have a common
    shingle before the point where less than ``similarity`` of either set is left.
    With each shingle comes a row of LEFT: what is left of the set from it on, and
    the whole set, by weight and by number of shingles.
    """
    shingle, count = np.unique(np.frombuffer(stored, np.uint32), return_counts=True)
    found = np.ones(len(shingle), np.int64)
    found[np.searchsorted(shingle, shared)] = found_in
    order = np.lexsort((shingle, found))
    wanted, left_of = np.zeros(len(shingle), bool), []
    for weight in (count * rare(shingle).astype(float), np.ones(len(shingle))):
        left = np.cumsum(weight[order][::-1])[::-1]
        wanted |= left >= similarity * left[0] * (1 - 1e-6)
        left_of += [left, np.full(len(left), left[0])]
    wanted &= found[order] > 1
    return shingle[order][wanted], np.stack(left_of, 1)[wanted]


def rarest_shingles(sets: DataFrame, known: Broadcast, similarity: float) -> DataFrame:
    """(content, shingle, and LEFT): what ``rarest`` gives for each of ``sets`` (id, content, shingles)."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, stored in zip(batch.column("id").to_pylist(), batch.column("shingles"), strict=True):
                shingle = np.unique(np.frombuffer(stored.as_py(), np.uint32)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingle), key)), pa.array(shingle)], ["id", "shingle"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = Rarity(*known.value)
        for batch in batches:
            chosen, left = [np.empty(0, np.int64)], [np.empty((0, len(LEFT)))]
            for stored, shared in zip(batch.column("shingles"), batch.column("shared"), strict=True):
                shingle, found = (shared.values.field(k).to_numpy() for k in ("shingle", "found"))
                keys, rest = rarest(stored.as_py(), shingle.astype(np.uint32), found, rare, similarity)
                chosen.append(keys.astype(np.int64))
                left.append(rest)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(c) for c in chosen[1:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("content").take(rows), pa.array(np.concatenate(chosen)),
                 *(pa.array(column) for column in np.concatenate(left).T.copy())], ["content", "shingle", *LEFT])

    held = saved(sets.select("id", "shingles").mapInArrow(spread, "id long, shingle long"), "held-shingles")
    several = held.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    shared = held.join(several, "shingle").groupBy("id").agg(F.collect_list(F.struct("shingle", "found")).alias("shared"))
    return saved(sets.join(shared, "id").select("content", "shingles", "shared")
                 .mapInArrow(choose, "content string, shingle long, " + ", ".join(f"{name} double" for name in LEFT)), "rarest-shingles")


def central_pairs(keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set in ``keys`` with the set of each shingle that has the least of its own before it.

    They join most of a large group, so that few pairs between groups remain.
    """
    centres = keys.groupBy("shingle").agg(F.max(F.struct(F.col("number_left") / F.col("number"), "content")).alias("centre"))
    return (keys.join(centres, "shingle").where("content <> centre.content")
            .select(F.least("content", "centre.content").alias("a"), F.greatest("content", "centre.content").alias("b")).distinct())


def pairs_between_groups(keys: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of sets in ``keys`` with different labels (node, label): all that can reach ``similarity``.

    From their first common shingle on, both sets must have enough left for the
    overlap that the similarity asks for; other pairs are not made.
    """
    keys = (keys.join(labels.withColumnRenamed("node", "content"), "content", "left")
            .withColumn("label", F.coalesce("label", "content")))
    mixed = keys.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    keys = saved(keys.join(mixed, "shingle"), "rarest-between-groups")
    overlap = similarity / (1 + similarity) * (1 - 1e-6)
    enough = lambda size: F.least(f"one.{size}_left", f"two.{size}_left") >= overlap * (F.col(f"one.{size}") + F.col(f"two.{size}"))
    together = F.expr("one.shingle = two.shingle and one.label < two.label") & (enough("weight") | enough("number"))
    return (keys.alias("one").join(keys.alias("two"), together)
            .select(F.least("one.content", "two.content").alias("a"), F.greatest("one.content", "two.content").alias("b")).distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each row's group of near copies: (doc_id, text_md5, content, group, class_id, links).

    ``content`` is a key of the text's words; rows with the same words always
    share a group. ``class_id`` is the least doc_id of the group, ``group`` the
    least content key, and ``links`` counts the other texts that this text was
    compared with and resembles: texts that share a band are compared with the
    band's first and last member, and with similar texts of other groups, but not
    each with each inside a group.
    A null text counts as empty, and texts without words are alike only if they
    are equal. Ids may be null or repeated: there is one result row per input
    row. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sampler, rare = ShingleSets(), Sampler(), Rarity(*known.value)
        for batch in small_batches(batches):
            texts, prints = batch.column("text").to_pylist(), batch.column("text_md5").to_pylist()
            content, bands = [f"-{p}" for p in prints], [None] * len(texts)
            for part in slices(texts):
                owner, shingle, count, keys = sets.read(texts[part])
                if not keys:
                    continue
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                found = sampler.bands(starts, shingle, count * rare(shingle)).view(np.int64)
                for row, values in zip(owner[starts].tolist(), found.tolist(), strict=True):
                    content[part.start + row], bands[part.start + row] = keys[row], values
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_md5"), pa.array(content), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_md5", "content", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = saved(texts.withColumn("text_md5", F.md5("text"))
                   .mapInArrow(sign, f"doc_id {id_type}, text_md5 string, content string, bands array<long>"), "signatures")
    contents = signed.where("bands is not null").groupBy("content").agg(F.first("bands").alias("bands"))
    members = saved(contents.select("content", F.posexplode("bands").alias("band", "value")), "bands")
    ends = saved(members.groupBy("band", "value").agg(F.min("content").alias("low"), F.max("content").alias("high"), F.count("*").alias("size"))
                 .where("low < high"), "band-ends")
    pairs = saved(members.join(ends, ["band", "value"]).select("content", F.explode(F.array("low", "high")).alias("other"))
                  .where("content <> other")
                  .select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct(), "candidates")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, seen = ShingleSets(), set()
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            content, stored = [], []
            for part in slices(texts):
                owner, shingle, count, keys = sets.read(texts[part])
                limits = np.searchsorted(owner, np.arange(len(texts[part]) + 1))
                for row, key in keys.items():
                    if key not in seen:
                        seen.add(key)
                        own = slice(limits[row], limits[row + 1])
                        content.append(key)
                        stored.append(np.repeat(shingle[own], count[own]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(content, pa.string()), pa.array(stored, pa.binary())], ["content", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    stored = saved(texts.select("text").mapInArrow(store, "content string, shingles binary").join(wanted, "content", "left_semi")
                   .dropDuplicates(["content"]), "shingle-sets")
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = Rarity(*known.value)
        for batch in batches:
            alike = [likeness(x.as_py(), y.as_py(), rare) >= similarity
                     for x, y in zip(batch.column("left"), batch.column("right"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        sides = (pairs.join(stored.select(F.col("content").alias("a"), F.col("shingles").alias("left")), "a")
                 .join(stored.select(F.col("content").alias("b"), F.col("shingles").alias("right")), "b"))
        return saved(sides.mapInArrow(verify, "a string, b string"), "verified-links")

    links = verified(pairs)
    labels = components(links)
    # Up to three members of a band have all been compared with each other.
    crowded = saved(members.join(ends.where("size > 3").select("band", "value"), ["band", "value"])
                    .join(labels.withColumnRenamed("node", "content"), "content", "left")
                    .select("band", "value", "content", F.coalesce("label", "content").alias("label")), "crowded-bands")
    mixed = crowded.groupBy("band", "value").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = saved(crowded.join(mixed, ["band", "value"], "left_semi").select("content").distinct()
                  .withColumn("id", F.monotonically_increasing_id()), "texts-apart")
    if not apart.isEmpty():
        keys = rarest_shingles(apart.join(stored, "content"), known, similarity)
        for between in (False, True):
            more = verified(pairs_between_groups(keys, labels, similarity) if between else central_pairs(keys).join(pairs, ["a", "b"], "left_anti"))
            if not more.isEmpty():
                links = links.union(more)
                labels = components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    groups = labels.join(degrees, "node").withColumnRenamed("node", "content")
    contents = saved(signed.groupBy("content").agg(F.min("doc_id").alias("least")).join(groups, "content", "left")
                     .select("content", "least", F.coalesce("label", "content").alias("group"), F.coalesce("links", F.lit(0)).alias("links")),
                     "contents")
    classes = contents.join(contents.groupBy("group").agg(F.min("least").alias("class_id")), "group").drop("least")
    return signed.drop("bands").join(classes, "content").select("doc_id", "text_md5", "content", "group", "class_id", "links")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the least (doc_id, text).

    All columns stay, whatever they are called. Of rows that repeat the same id
    and text, one stays.
    """
    row = F.struct("doc_id", "text_md5")
    kept = saved(near_duplicates(docs, similarity).groupBy("group")
                 .agg(F.min(row).alias("row")).select("row.*"), "kept-rows").select(F.struct("doc_id", "text_md5").alias("kept"))
    whole = docs.select(F.struct("*").alias("doc"))
    own = F.struct(F.col("doc.doc_id").alias("doc_id"), F.md5(F.coalesce("doc.text", F.lit(""))).alias("text_md5"))
    found = (whole.withColumn("own", own)
             .join(kept, F.expr("own.doc_id <=> kept.doc_id and own.text_md5 = kept.text_md5"), "left_semi"))
    return found.dropDuplicates(["own"]).select("doc.*")
