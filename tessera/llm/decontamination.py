"""Find test items of benchmarks in documents, with a budget of edits.

A text that differs from an item by at most e edits holds at least one of the
item's e + 1 pieces unchanged. An Aho-Corasick automaton finds all pieces of a
block of items in one reading of a document, and Myers' bit-parallel edit
distance verifies the text around each hit.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

EDITS = 0.05  # edits allowed, as a share of an item's characters
SHORT = 10  # items of fewer letters only match a document that is nothing else
BLOCK_CHARS = 2_000_000  # item text that one pass over the documents searches
GAPS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words, one space apart: what items and documents are compared by."""
    return GAPS.sub(" ", (text or "").lower()).strip()


def letters(text: str) -> int:
    """The number of letters and digits; a wide one, such as a Chinese character, says as much as two."""
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in text if char != " ")


def distance(pattern: str, text: str) -> int:
    """The least edit distance between ``pattern`` and any part of ``text``."""
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    ones, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score, best = ones, 0, len(pattern), len(pattern)
    for char in text:
        same = places.get(char, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ones & ~(flat | up), up & flat
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up, down = fall | ones & ~(same | down | rise), rise & (same | down)
    return best


class ItemMatcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        import ahocorasick

        self.items = [(item, plain(text)) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(self.items):
            n = self.budget(text) + 1
            cuts = [len(text) * k // n for k in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    pieces.setdefault(text[a:b], []).append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    @staticmethod
    def budget(text: str) -> int:
        return int(EDITS * len(text))

    def matches(self, text: str | None) -> Iterator[tuple[int, int]]:
        """(item, edits) for each item that ``text`` holds."""
        text = plain(text)
        windows: dict[int, list[list[int]]] = {}
        for end, (length, owners) in self.automaton.iter(text):
            for i, offset in owners:
                start, size = end + 1 - length - offset, len(self.items[i][1])
                spare = self.budget(self.items[i][1])
                windows.setdefault(i, []).append([max(0, start - spare), start + size + spare])
        for i, found in windows.items():
            item, wanted = self.items[i]
            spare = self.budget(wanted)
            if letters(wanted) < SHORT and abs(len(text) - len(wanted)) > spare:
                continue
            joined = []
            for start, stop in sorted(found):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], stop)
                else:
                    joined.append([start, stop])
            edits = min(distance(wanted, text[start:stop]) for start, stop in joined)
            if edits <= spare:
                yield item, edits


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) of ``benchmark`` that have words, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if plain(row.text):
            block.append((row.item_id, row.text))
            size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for each document of ``docs`` and item of ``benchmark`` that it holds.

    An item counts as held if the document has a passage within the budget of
    edits, case, marks and white space aside. Items of fewer than SHORT letters
    occur in any text by chance, so they only count if the document is nothing
    else. Null and empty texts hold nothing.
    Rows that repeat in ``docs`` repeat in the result.
    """
    docs = docs.select("doc_id", "text")
    id_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(items.value)
            for batch in batches:
                rows = [(i, *match) for i, text in enumerate(batch.column("text")) for match in matcher.matches(text.as_py())]
                places, ids, edits = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(places, pa.int64())), pa.array(ids, item_kind), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"])

        item_kind = to_arrow_type(item_type)
        found = found.union(docs.mapInArrow(run, schema))
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    for block in item_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(items.value)
            for batch in batches:
                clean = [next(matcher.matches(text.as_py()), None) is None for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
