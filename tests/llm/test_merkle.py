"""The manifest against a plain tree over all rows, and documents changed after it was written."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle
from tessera.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root string, place long"


def joined_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and for each one the siblings up to the root, in order."""
    above, found, level = list(range(len(nodes))), [[] for _ in nodes], nodes
    while len(level) > 1:
        for i, at in enumerate(above):
            start = at - at % 8
            found[i] += level[start:at] + level[at + 1 : start + 8]
            above[i] = at // 8
        level = [joined_digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], found


def plain_proofs(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, digest of all siblings) of each row (doc_id, text, lang, source, n_chars)."""
    def framed(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = joined_digest(*map(framed, (doc_id, source, lang, n_chars, text)))
        trees.setdefault((lang is not None, (lang or "").encode()), []).append((doc_id is not None, doc_id or 0, leaf))
    own = {key: (sorted(leaves), *plain_tree([leaf for *_, leaf in sorted(leaves)])) for key, leaves in trees.items()}
    root, top = plain_tree([own[key][1] for key in sorted(own)])
    return [(i if known else None, leaf, own[key][1], root, joined_digest(*siblings, *higher)) for key, higher in zip(sorted(own), top, strict=True)
            for (known, i, leaf), siblings in zip(own[key][0], own[key][2], strict=True)]


@pytest.fixture(scope="module")
def rows():
    """Languages with one tree level, with several stored ones, and with a single document; nulls and a repeated row."""
    many = [(i, f"text {i} ä", "en", f"s{i % 3}", i) for i in range(1100)]
    some = [(i, None if i % 5 else "", "de", None, None) for i in range(-3, 70)]
    return [*many, *some, (7, "x" * 100_000, "fr", "s", 1), (8, "no language", None, "s", 1), (None, "no id", "en", "s", 1), (5, "text 5 ä", "en", "s2", 5)]


def manifest(spark, rows, **columns):
    path = work_path(spark, "manifest-test", unique=True)
    docs = spark.createDataFrame([(*row, "own", "own", 1) for row in rows], SCHEMA).withColumns(columns)
    merkle.write_manifest(docs, path, keep=list(columns))
    return merkle.proofs(spark, path)


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    proofs = manifest(spark, rows).select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")))
    assert sorted(map(tuple, proofs.collect()), key=lambda r: str(r)) == sorted(plain_proofs(rows), key=lambda r: str(r))


def test_only_unchanged_documents_are_verified(spark, rows):
    later = merkle.digest("doc_id", "source", "lang", "n_chars", F.when(F.col("lang") == "fr", F.lit("changed")).otherwise(F.col("text")))
    checked = merkle.verified(manifest(spark, rows, later=later), F.col("later"))
    assert [(r.doc_id, r.lang) for r in checked.where("not verified").collect()] == [(7, "fr")]
    assert checked.where("verified").count() == len(rows) - 1


@pytest.mark.parametrize("n", [0, 1])
def test_few_documents(spark, n):
    found = manifest(spark, [(1, "only one", "en", "s", 8)] * n).collect()
    assert len(found) == n and all(r.leaf == r.subroot == r.root and not r.siblings for r in found)
