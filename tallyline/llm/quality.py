"""Text quality by a factorisation machine.

Features are hashed words, structure statistics in bins and the length that
the table declares.  Besides a weight, each feature has a short vector; the
product of two vectors weighs the pair, so a statistic can mean one thing
among some words and another among others.  All pairs together cost one pass,
since twice their sum is the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.labelled import examples, is_held_out

WORD_SLOTS = 1 << 14
BINS = 24
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = bytes(range(48, 58))
_SPACES = b" \t\n\x0b\x0c\r"
STATISTICS = ("length", "word_length", "upper", "digits", "marks", "distinct_words",
              "distinct_pairs", "commonest_word", "marked_words", "line_length", "declared_length")
SLOTS = WORD_SLOTS + BINS * len(STATISTICS)


def statistics(text: bytes, words: list[bytes], declared: float) -> list[float]:
    """The structure statistics, each between 0 and 1."""
    size, count = max(1, len(text)), max(1, len(words))

    def share(kind: bytes) -> float:
        return 1 - len(text.translate(None, kind)) / size

    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64,
                      len(words))
    pairs = len(np.unique(ids[1:] * len(numbers) + ids[:-1])) if len(words) > 1 else 1
    most = int(np.bincount(ids).max()) if len(words) else 0
    marked = sum(word[-1] in b"!#$%&*|=+~^<>" for word in words)
    return [np.log1p(len(text)) / 16, size / count / 24, share(_UPPER), share(_DIGITS),
            1 - share(_LETTERS) - share(_DIGITS) - share(_SPACES), len(numbers) / count,
            pairs / max(1, count - 1), most / count, marked / count,
            np.log1p(size / (text.count(b"\n") + 1)) / 12, np.log1p(max(0.0, declared)) / 16]


def features(text: str | None, declared: float | None) -> np.ndarray:
    """The slots of the features a text has: its distinct hashed words, then one bin a statistic."""
    body = (text or "").encode("utf-8", "surrogatepass")
    words = body.split()
    known = declared if declared is not None and declared == declared else len(text or "")
    hashed = np.fromiter(map(crc32, set(word.lower() for word in set(words))), np.int64)
    values = np.clip(np.array(statistics(body, words, known)), 0, 0.999)
    bins = WORD_SLOTS + np.arange(len(values)) * BINS + (values * BINS).astype(np.int64)
    return np.concatenate([np.unique(hashed % WORD_SLOTS), bins]).astype(np.int32)


@dataclass
class FactorisationMachine:
    """Weights and vectors of all slots."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def scales(slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Feature values: words share the weight of one statistic, however many there are."""
        lengths = np.diff(np.append(starts, len(slots)))
        words = np.maximum(1, lengths - len(STATISTICS))
        return np.where(slots < WORD_SLOTS, np.repeat(1 / np.sqrt(words), lengths), 1.0)

    def parts(self, slots: np.ndarray, starts: np.ndarray, values: np.ndarray):
        weighed = self.vectors[slots] * values[:, None]
        sums = np.add.reduceat(weighed, starts)
        squares = np.add.reduceat(weighed ** 2, starts)
        linear = np.add.reduceat(self.weights[slots] * values, starts)
        return sums, self.bias + linear + 0.5 * (sums ** 2 - squares).sum(axis=1)

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each row of slots."""
        slots, starts = flat(rows)
        _, raw = self.parts(slots, starts, self.scales(slots, starts))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(row) for row in rows])
    return np.concatenate(rows), np.concatenate([[0], np.cumsum(lengths)[:-1]])


def train(rows: list[np.ndarray], labels: np.ndarray, rank: int = 6, epochs: int = 8,
          rate: float = 0.08, decay: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Fit by Adagrad in small batches; one class alone gives a constant score."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(SLOTS),
                                 rng.normal(0, 0.05, (SLOTS, rank)))
    if len(np.unique(labels)) < 2:
        model.vectors[:] = 0
        return model
    past_weights, past_vectors = np.full(SLOTS, 1e-3), np.full((SLOTS, rank), 1e-3)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 128):
            batch = order[at:at + 128]
            slots, starts = flat([rows[k] for k in batch])
            values = model.scales(slots, starts)
            sums, raw = model.parts(slots, starts, values)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
            lengths = np.diff(np.append(starts, len(slots)))
            each = np.repeat(error / len(batch), lengths) * values
            pull = np.repeat(sums, lengths, axis=0) - model.vectors[slots] * values[:, None]
            used, place = np.unique(slots, return_inverse=True)
            by_slot = np.argsort(place, kind="stable")
            firsts = np.searchsorted(place[by_slot], np.arange(len(used)))
            step = np.add.reduceat(each[by_slot], firsts) + decay * model.weights[used]
            turn = (np.add.reduceat((each[:, None] * pull)[by_slot], firsts)
                    + decay * model.vectors[used])
            past_weights[used] += step ** 2
            past_vectors[used] += turn ** 2
            model.weights[used] -= rate * step / np.sqrt(past_weights[used])
            model.vectors[used] -= rate * turn / np.sqrt(past_vectors[used])
            model.bias -= rate * error.mean()
    return model


def _featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"].array, "slots": [
            features(*row) for row in zip(batch["text"], batch["declared"])]})


def _scored(model: FactorisationMachine):
    def run(text: pd.Series, declared: pd.Series) -> pd.Series:
        scores = [model.score([features(*row) for row in zip(text[at:at + 500],
                                                             declared[at:at + 500])])
                  for at in range(0, len(text), 500)]
        return pd.Series(np.concatenate(scores) if scores else np.empty(0))
    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", length_column: str = "n_chars",
                  label_column: str = "quality", most_examples: int = 20_000,
                  score_column: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_column``, the probability that a text is of good quality.

    The machine learns from at most ``most_examples`` labelled rows outside the
    held-out fold.  Inputs of a score are the text and the declared length (the
    text's own where it is NULL or absent).  NULL counts as an empty text, which
    has a score like any other.  Without labels every score is 0.5.  Rows, their
    order of columns and repeats stay as they are, but for a column named ``score_column``.
    """
    if length_column in docs.columns:
        declared = F.col(length_column).cast("double")
    else:
        declared = F.length(text_column).cast("double")
    inputs = docs.select(id_column, F.col(text_column).cast("string").alias("text"),
                         declared.alias("declared"))
    rows = (examples(inputs, labels, label_column, id_column, most_examples)
            .select("label", "text", "declared")
            .mapInPandas(_featurize, "label int, slots array<int>").toPandas())
    model = train([np.asarray(slots, np.int32) for slots in rows["slots"]],
                  rows["label"].to_numpy(float))
    score = F.pandas_udf(_scored(model), "double")
    return docs.withColumn(score_column, score(F.col(text_column).cast("string"), declared))


def classify_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                     threshold: float = 0.3, **options) -> DataFrame:
    """The id column, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    scored = score_quality(docs, labels, id_column, **options)
    return scored.select(
        id_column, is_held_out(id_column).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
