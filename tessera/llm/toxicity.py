"""Toxic documents by insults, also misspelled ones, and by how they are used.

The lexicon holds common insults and the words that mark toxic documents in a
labelled sample. A trie of its terms, walked together with Levenshtein automata,
accepts each word within one edit of a term, or two of a long insult; a swap of
neighbouring letters is one edit. The words around a hit tell whether
it is quoted or aimed at somebody; only the latter counts in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import labelled_sample, saved
from tessera.llm.regression import fit_logistic, sigmoid

SAMPLE = 20_000  # labelled documents that terms and weights are learned from, at most
#: Common English insults; a labelled sample adds those of other languages.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "idiot", "imbecile", "jackass", "loser",
           "moron", "pathetic", "retard", "scum", "scumbag", "stupid", "trash", "worthless")
#: Words before a term that report it instead of using it.
REPORTING = {"said", "says", "called", "wrote", "quoted", "quote", "word", "words", "term", "phrase", "slur"}
OPENING, CLOSING = "\"'“„«‘(", "\"'”“»’)"
WINDOW = 6  # words before and after a hit that decide about quotation
QUOTED = 0.2  # what a quoted term counts
NEAR, FAINT = 0.8, 0.4  # the weights of a misspelled insult, and of what resembles a learned term
LONG, VERY_LONG = 5, 8  # letters from which a term may have one edit, and an insult two
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
MARKS = re.compile(r"[\W_]+")


class Lexicon:
    """Accepts words that are terms or within the edits that a longer term may have.

    A state is a set of places (trie node, edits so far, letter that must follow to end a swap).
    """

    def __init__(self, terms: list[str], harmless: set[str]) -> None:
        self.harmless = harmless.difference(terms)
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # the edits that the term ending at a node may have
        self.insults: set[int] = set()  # the nodes where common insults end
        self.most = [0]  # the same for the terms that lead through a node, at most
        for term in terms:
            node, allowed = 0, (len(term) >= LONG) + (len(term) >= VERY_LONG and term in INSULTS)
            self.most[0] = max(self.most[0], allowed)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][char]
                self.most[node] = max(self.most[node], allowed)
            self.ends[node] = allowed
            if term in INSULTS:
                self.insults.add(node)
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self.closed({(0, 0, "")})
        self.known: dict[str, float] = {}

    def closed(self, places: set[tuple[int, int, str]]) -> frozenset:
        """The places that terms still allow, and those reached by leaving out letters of a term."""
        least: dict[tuple[int, str], int] = {}
        todo = list(places)
        while todo:
            node, edits, swap = todo.pop()
            if edits <= self.most[node] and edits < least.get((node, swap), 3):
                least[node, swap] = edits
                if not swap:
                    todo += [(child, edits + 1, "") for child in self.children[node].values()]
        return frozenset((node, edits, swap) for (node, swap), edits in least.items())

    def step(self, state: frozenset, char: str) -> frozenset:
        after = self.steps.setdefault(state, {})
        if char not in after:
            places = set()
            for node, edits, swap in state:
                if swap:
                    if swap == char:
                        places.add((node, edits, ""))
                    continue
                places.add((node, edits + 1, ""))
                for letter, child in self.children[node].items():
                    places.add((child, edits + (letter != char), ""))
                    if letter != char and char in self.children[child]:
                        places.add((self.children[child][char], edits + 1, letter))
            after[char] = self.closed(places)
        return after[char]

    def weight(self, token: str) -> float:
        """1 for a term, NEAR or FAINT for a misspelled one, 0 for any other token.

        Marks around a token don't count. Those inside may stand for a letter or
        part two words, so the words between them are weighed too.
        """
        if token not in self.known:
            if len(self.known) > 300_000:
                self.known.clear()
            word = EDGES.sub("", token)
            self.known[token] = max([self.word_weight(word), *(self.word_weight(w) for w in MARKS.split(word)[1:] + MARKS.split(word)[:-1])])
        return self.known[token]

    def word_weight(self, word: str) -> float:
        state = self.start
        for char in word:
            state = self.step(state, char)
            if not state:
                break
        ends = {node: edits for node, edits, swap in state if not swap and edits <= self.ends.get(node, -1)} if word else {}
        if 0 in ends.values():
            return 1.0
        return 0.0 if not ends or word in self.harmless else FAINT if self.insults.isdisjoint(ends) else NEAR

    def read(self, text: str) -> list[float]:
        """What a text says about itself: whether terms are used, how much and how densely; then the same of faint ones.

        Quoted and misspelled terms count less.
        """
        tokens = text.lower().split()
        weigh = {t: w for t in set(tokens) if (w := self.weight(t))}
        clear = faint = 0.0
        for i, token in enumerate(tokens) if weigh else ():
            if token in weigh:
                use = QUOTED if self.is_quoted(tokens, i) else 1.0
                if weigh[token] == FAINT:
                    faint += use
                else:
                    clear += use * weigh[token]
        return [1.0, *(f for n in (clear, faint) for f in (min(n, 1.0), float(np.log1p(n)), 100 * n / (len(tokens) + 100)))]

    @staticmethod
    def is_quoted(tokens: list[str], at: int) -> bool:
        before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
        opened = False
        for token in before:
            opened = (opened or token[0] in OPENING) and token.rstrip(".,;:!?")[-1:] not in CLOSING
        opened = opened or tokens[at][0] in OPENING
        closed = any(t.rstrip(".,;:!?")[-1:] in CLOSING and t.rstrip(".,;:!?") for t in [tokens[at], *after])
        return opened and closed or any(EDGES.sub("", t) in REPORTING for t in before[-2:])


def learned_words(sample: DataFrame) -> tuple[list[str], set[str]]:
    """Terms that mark toxic texts of ``sample`` (label, text), and harmless words that resemble terms.

    A term is in at least three toxic texts, and at least 20 times as frequent in
    them as in clean ones. A word is harmless if its share of the clean texts is
    greater than that of the toxic ones.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"))).alias("word")
    counts = saved(sample.select("label", words).where("word <> ''").groupBy("word")
                   .agg(F.sum("label").alias("toxic"), F.count("*").alias("all")), "labelled-words")
    total = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = total[0] or 0, total[1] - (total[0] or 0)
    often = F.col("toxic") / max(toxic, 1) >= 20 * (F.col("all") - F.col("toxic") + 0.2) / max(clean, 1)
    found = counts.where("toxic >= 3").where(often).collect()
    terms = sorted({*INSULTS, *(r.word for r in found)})

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, set())
        for batch in batches:
            yield batch.filter(pa.array([0 < lexicon.weight(w) < 1 for w in batch.column("word").to_pylist()], pa.bool_()))

    clean_words = counts.where((F.col("all") - F.col("toxic")) / max(clean, 1) > F.col("toxic") / max(toxic, 1)).select("word")
    return terms, {r.word for r in clean_words.mapInArrow(alike, "word string").collect()}


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[list[str], set[str], np.ndarray]:
    """Terms, harmless words and weights from at most about SAMPLE of the documents that ``labels`` (doc_id, toxic) covers."""
    sample = saved(labelled_sample(docs, labels, "toxic", SAMPLE), "toxicity-sample")
    terms, harmless = learned_words(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, harmless)
        for batch in batches:
            rows = [lexicon.read(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "use"])

    rows = sorted(sample.mapInArrow(read, "label int, use array<double>").collect())
    # Three made-up rows say what holds without any label: no term is clean, a used term is toxic, also a faint one.
    one, none = [1, np.log(2), 1], [0, 0, 0]
    use = np.array([[1.0, *none, *none], [1.0, *one, *none], [1.0, *none, *one], *(r.use for r in rows)])
    return terms, harmless, fit_logistic(use, np.array([0, 1, 1, *(r.label for r in rows)]), ridge=0.1)


def with_toxicity(docs: DataFrame, model: tuple[list[str], set[str], np.ndarray], name: str = "score") -> DataFrame:
    """(doc_id, ``name``) for each row of ``docs``: how likely its whole text is toxic, from 0 to 1.

    Null and empty texts have the score of a text without terms. Ids may be
    null or repeated.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*model[:2])
        for batch in batches:
            rows = [lexicon.read(t or "") for t in batch.column("text").to_pylist()]
            found = sigmoid(np.array(rows).reshape(-1, len(model[2])) @ model[2])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", name])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {name} double")
