"""Token counts of texts under a unigram vocabulary.

The best segmentation of a word depends on its prefix alone up to each
character.  Distinct words are therefore taken in sorted order, as a walk
through their trie: scores along a shared prefix are computed once, and the
count at a word's end is kept for all its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame

WORD_START = "▁"


def read_pieces(model_path: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with unigram log scores.

    Models that rank pieces instead of weighing them get scores by Zipf's law
    on the rank.  Control, unknown and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    pieces = {model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)
                      or model.is_unused(k))}
    ranked = sorted(pieces, key=lambda piece: -pieces[piece])
    if all(float(score).is_integer() for score in pieces.values()):
        total = math.log(sum(1 / (k + 2) for k in range(len(ranked))))
        return {piece: -math.log(k + 2) - total for k, piece in enumerate(ranked)}
    return pieces


class PieceCounter:
    """Counts the pieces in the best segmentation of words."""

    def __init__(self, pieces: dict[str, float], most_words: int = 400_000):
        # Pieces by their characters from the last to the first.
        self.endings: dict = {}
        for piece, score in pieces.items():
            node = self.endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = score
        # A character without a piece is spelled in bytes, which any piece beats.
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.most_words = most_words
        self.known: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of words not seen so far."""
        words = set(words)
        if len(self.known) + len(words) > self.most_words:
            self.known = {}
        fresh = sorted(words.difference(self.known))
        scores, counts, last = [0.0], [0], ""
        for word in fresh:
            spelled = WORD_START + word
            shared = 0
            for one, other in zip(spelled, last):
                if one != other:
                    break
                shared += 1
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared, len(spelled)):
                size = len(spelled[end].encode("utf-8", "surrogatepass"))
                best, count = scores[end] + size * self.unknown, counts[end] + size
                node, start = self.endings, end
                while start >= 0:
                    node = node.get(spelled[start])
                    if node is None:
                        break
                    score = node.get("")
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, counts[start] + 1
                    start -= 1
                scores.append(best)
                counts.append(count)
            self.known[word] = counts[-1]
            last = spelled


def _count(pieces: dict[str, float]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(pieces)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                split = [(text or "").split() for text in part["text"]]
                counter.learn(word for words in split for word in words)
                known = counter.known
                yield pd.DataFrame({"id": part["id"].array, "n_words": list(map(len, split)),
                                    "n_tokens": [sum(map(known.__getitem__, words))
                                                 for words in split]})
    return run


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id column with ``n_words`` and ``n_tokens`` of every row.

    The driver reads the vocabulary at ``model_path`` and sends it to the tasks.
    Words end at white space.  NULL and empty texts have no tokens, repeated rows
    each get their count, and an empty table gives an empty result.  Other
    columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    counted = docs.selectExpr(f"`{id_column}` as id", f"cast(`{text_column}` as string) as text")
    return counted.mapInPandas(_count(read_pieces(model_path)), (
        f"id {kind}, n_words long, n_tokens long")).withColumnRenamed("id", id_column)
