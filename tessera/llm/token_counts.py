"""Count the tokens of a unigram tokenizer without making them.

The most likely segmentation of a word is the best path through all vocabulary
pieces that match in it. An Aho-Corasick automaton lists the matches, and the
path's score and number of pieces are all that is carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space before a word, as in the vocabulary
UNKNOWN_PENALTY = 10.0  # below the least score in the vocabulary
MOST_WORDS = 300_000


def unigram_vocabulary(model: str) -> list[tuple[str, float]]:
    """The pieces and scores of a sentencepiece model file, in the order of their ids."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=Path(model).read_bytes())
    return [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())]


class PieceCounter:
    """Counts pieces as a unigram tokenizer with byte fallback makes them, word by word."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """The number of pieces on the best path through ``word``.

        Of equally good ways to reach a place, the one with the longest last
        piece counts. A character without a piece costs one token for each of
        its UTF-8 bytes.
        """
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            matches[end].append(match)
        scores, counts = [0.0], [0]
        for end, found in enumerate(matches, 1):
            best, count = None, 0
            for length, score in found:  # the longest comes first
                total = scores[end - length] + score
                if best is None or total > best:
                    best, count = total, counts[end - length] + 1
            if not found or found[-1][0] > 1:
                total = scores[-1] + self.unknown
                if best is None or total > best:
                    best, count = total, counts[-1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        known, out = self.known, []
        for text in texts:
            text = text.replace(" ", SPACE)
            words = (text[1:] if text.startswith(SPACE) else text).split(SPACE) if text else []
            for word in set(words).difference(known):
                known[word] = self.word(SPACE + word)
            out.append(sum(map(known.__getitem__, words)))
            if len(known) > MOST_WORDS:
                known.clear()
        return out


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) for each row of ``docs`` (doc_id, text), over its whole text.

    Null and empty texts have no tokens. Ids may be null or repeated.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(sent.value)
        for batch in batches:
            counts = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
