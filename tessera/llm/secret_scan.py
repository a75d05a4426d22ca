"""Secrets in texts: known patterns, and strings that a battery of tests cannot tell from random ones.

Each long string of letters and digits is read in the narrowest encoding that has all
of its characters. Three tests ask whether it may be random there: whether all
characters are equally frequent (chi-squared), whether it changes between the lower and
the upper half of the alphabet as often as chance does (runs), and whether
neighbours are related (serial correlation). Paths, names and other regular strings
fail. As longer strings fail more easily, those of each encoding and length are
judged together, so that at most a given share of the strings turned down is random.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tessera.llm.common import saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
RUN = re.compile("[A-Za-z0-9+/_-]{20,}")
PIECE = re.compile("[A-Za-z0-9]{20,}")

# Alphabets in their usual order, and the fewest characters that tell random strings from words and numbers.
LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
ENCODINGS = [(DIGITS + "abcdef", 24), (DIGITS + "ABCDEF", 24), (UPPER + "234567", 24), (DIGITS + LOWER, 24), (DIGITS + UPPER, 24),
             (UPPER + LOWER + DIGITS + "+/", 20), (UPPER + LOWER + DIGITS + "-_", 20)]
LOST = 0.01  # share of random strings among those turned down
STEPS = 4  # p-values are counted in steps of a fourth root of two


def encoding(text: str) -> int | None:
    """The index of the narrowest encoding of ``text``; none if it is too short, or has letters or digits only."""
    found = set(text)
    if found.isdisjoint(DIGITS) or found.isdisjoint(string.ascii_letters):
        return None
    for i, (alphabet, shortest) in enumerate(ENCODINGS):
        if found.issubset(alphabet):
            return i if len(text) >= shortest else None
    return None


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def evenness(values: np.ndarray, symbols: int) -> float:
    """The chance that random characters are as unevenly frequent.

    The chi-squared statistic grows with the number of equal pairs, which is nearly
    Poisson distributed also where strings are shorter than their alphabet.
    """
    counts = np.bincount(values)
    pairs, mean = int((counts * (counts - 1) // 2).sum()), len(values) * (len(values) - 1) / 2 / symbols
    if mean > 200:
        return math.erfc((pairs - 0.5 - mean) / math.sqrt(2 * mean)) / 2
    term = below = math.exp(-mean)
    for k in range(1, pairs):
        term *= mean / k
        below += term
    return max(1 - below, 1e-15) if pairs else 1.0


def randomness(text: str, alphabet: str) -> float:
    """A p-value of ``text`` being random characters of ``alphabet``: small if any of the three tests speaks against it."""
    values = np.array([alphabet.index(c) for c in text])
    n, half = len(values), values >= len(alphabet) // 2
    runs = 1 + np.count_nonzero(half[1:] != half[:-1])
    centred = values - (len(alphabet) - 1) / 2
    related = (centred[1:] * centred[:-1]).sum() / ((len(alphabet) ** 2 - 1) / 12 * math.sqrt(n - 1))
    return min(1.0, 3 * min(evenness(values, len(alphabet)), two_sided((runs - (n + 1) / 2) / (math.sqrt(n - 1) / 2)), two_sided(related)))


def known(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings that match a known pattern, in order."""
    found, plain = [], text.lower()
    if any(name in plain for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for run in RUN.finditer(text) for m in HEX.finditer(text, *run.span())])


def doubtful(text: str, found: list[tuple[int, int, int]]) -> Iterator[dict]:
    """The encoded strings of ``text`` outside the spans ``found``, with their p-values.

    A string that is regular as a whole may be a path that holds a secret, so its pieces are tested then.
    """
    for run in RUN.finditer(text):
        whole = encoding(run[0])
        if whole is not None and randomness(run[0], ENCODINGS[whole][0]) > LOST:
            strings = [run]
        else:
            strings = list(PIECE.finditer(text, *run.span())) or [run]
        for match in strings:
            kind = encoding(match[0])
            if kind is not None and not any(start <= match.start() and match.end() <= end for start, _, end in found):
                p = randomness(match[0], ENCODINGS[kind][0])
                yield {"encoding": kind, "size": len(match[0]).bit_length(), "level": int(-STEPS * math.log2(max(p, 1e-15))),
                       "name": blake2b(match[0].encode(), digest_size=16).digest(), "start": match.start(), "end": match.end()}


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
DOUBT = pa.struct([("encoding", pa.int32()), ("size", pa.int32()), ("level", pa.int32()), ("name", pa.binary()),
                   ("start", pa.int32()), ("end", pa.int32())])


def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, doubts = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans.append(known(text))
            doubts.append(list(doubtful(text, spans[-1])))
        spans = [[dict(zip(("start", "kind", "end"), span, strict=True)) for span in own] for own in spans]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(SPAN)), pa.array(doubts, pa.list_(DOUBT))],
                                         ["doc_id", "spans", "doubts"])


def turned_down(doubts: DataFrame) -> Column:
    """Per encoding and size: the level from which on strings are regular, by the Benjamini-Hochberg procedure.

    Each different string counts once, however often it is repeated. There is one
    row for each encoding, size and level at most, whatever the number of strings.
    """
    own = Window.partitionBy("encoding", "size")
    counts = doubts.distinct().groupBy("encoding", "size", "level").count()
    share = F.sum("count").over(own.orderBy(F.desc("level"))) / F.sum("count").over(own)
    limits = (counts.withColumn("share", share).where(F.pow(F.lit(2.0), -F.col("level") / STEPS) <= LOST * F.col("share"))
              .groupBy("encoding", "size").agg(F.min("level").alias("level")).collect())
    entries = [F.lit(v) for r in limits for v in (100 * r.encoding + r.size, r.level)]
    return F.create_map(*entries) if entries else F.expr("cast(map() as map<int, int>)")


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each of ``docs`` (doc_id, text): an array of (start, kind, end), in this order.

    Places count code points and ``end`` is exclusive; ``kind`` is an index of KINDS.
    Null and empty texts have none. Each row is scanned by itself, also repeated ones.
    Random strings inside a known pattern are not reported again. Strings of letters
    alone or digits alone are taken for words and numbers.
    """
    schema = StructType([docs.schema["doc_id"], *(StructField(name, from_arrow_type(pa.list_(kind))) for name, kind in (("spans", SPAN), ("doubts", DOUBT)))])
    found = saved(docs.select("doc_id", "text").mapInArrow(scanned, schema), "secrets")
    limits = turned_down(found.select(F.explode("doubts").alias("d")).select("d.encoding", "d.size", "d.level", "d.name"))
    regular = lambda d: d["level"] >= F.coalesce(F.element_at(limits, d["encoding"] * 100 + d["size"]), F.lit(1 << 30))
    random = F.transform(F.filter("doubts", lambda d: ~regular(d)),
                         lambda d: F.struct(d["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), d["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("spans", random)).alias("spans"))
