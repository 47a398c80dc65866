"""Toxicity by gradient-boosted trees over a few dense features.

A lexicon of insults, taken from a short list and from the words and word
beginnings that mark toxic examples, gives densities; others are how near an
insult stands to a second-person word, capitals, punctuation and disguised
spelling.  An isotonic fit turns the trees' margins into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.labelled import examples, is_held_out
from tallyline.sources.staging import stage

INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "worthless")
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre "
    "vos usted tú ti tus vosotros".split())
# Digits and signs that stand for letters in disguised spelling.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
_EDGES = ".,;:!?\"'()[]{}*#%&$|<>"
PREFIXES = (4, 5, 6)
FEATURES = ("insult_density", "insults", "strongest", "distinct_insults", "nearest_you",
            "capitals", "shouted_words", "exclamations", "punctuation", "disguised",
            "disguised_insults", "length")


def plain_word(word: str) -> str:
    return word.strip(_EDGES).lower()


def word_terms(text: str | None) -> set[str]:
    """The distinct words of a text and their beginnings, marked by a trailing ``-``."""
    words = {plain_word(word) for word in (text or "").split()}
    return words.union(*({word[:size] + "-" for word in words if len(word) >= size}
                         for size in PREFIXES)) - {""}


class Addressed(dict):
    """Remembers for each written word whether it is in the second person."""

    def __missing__(self, word: str) -> bool:
        if len(self) > 400_000:
            self.clear()
        self[word] = found = plain_word(word) in SECOND_PERSON
        return found


class Lexicon(dict):
    """Remembers for each written word how strongly it marks toxic text; 0 if not at all."""

    def __init__(self, strengths: dict[str, float], most: int = 400_000):
        super().__init__()
        self.strengths, self.most, self.addressed = strengths, most, Addressed()

    def __missing__(self, word: str) -> float:
        plain = plain_word(word)
        found = max([self.strengths.get(plain, 0.0), *(
            self.strengths.get(plain[:size] + "-", 0.0) for size in PREFIXES)])
        if not found and not plain.isalpha():
            found = -self.strengths.get(re.sub(r"[^\w]|_", "", plain.translate(DISGUISE)), 0.0)
        if len(self) > self.most:
            self.clear()
        self[word] = found
        return found


def dense_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES``; a disguised insult counts as an insult too."""
    body = text or ""
    words = body.split()
    count, size = max(1, len(words)), max(1, len(body))
    marks = np.fromiter(map(lexicon.__getitem__, words), float, len(words))
    hits = np.flatnonzero(marks)
    nearest = 0.0
    if len(hits):
        you = np.flatnonzero(np.fromiter(map(lexicon.addressed.__getitem__, words), bool,
                                         len(words)))
        if len(you):
            after = np.searchsorted(hits, you)
            gaps = np.minimum(np.abs(hits[np.minimum(after, len(hits) - 1)] - you),
                              np.abs(hits[np.maximum(after - 1, 0)] - you))
            nearest = 1 / (1 + int(gaps.min()))
    inner = sum(not word.isalpha() and any(c in "013457@$!*" for c in word[1:-1])
                and any(map(str.isalpha, word)) for word in words)
    letters = body.encode("utf-8", "surrogatepass")
    capitals = len(letters) - len(letters.translate(None, bytes(range(65, 91))))
    signs = len(letters) - len(letters.translate(None, b".,;:!?'\"()#$%&*|"))
    return [len(hits) / count, float(np.log1p(len(hits))),
            float(np.abs(marks).max()) if len(words) else 0.0,
            float(len({words[k].lower() for k in hits.tolist()})), nearest, capitals / size,
            sum(len(word) > 2 and word.isupper() for word in words) / count,
            body.count("!") / size, signs / size, inner / count, float((marks < 0).sum()),
            float(np.log1p(len(words)))]


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"]):
            terms = list(word_terms(text))
            yield pd.DataFrame({"term": terms, "label": np.full(len(terms), label, np.int32)})


def learn_lexicon(learned: DataFrame) -> dict[str, float]:
    """Strengths of the terms that occur in toxic examples beyond chance.

    A term stays if the likelihood ratio of its counts against the general
    share of toxic examples exceeds what the best of so many terms would reach
    by chance.  The examples are bounded in number, and with them the terms.
    """
    toxic, total = learned.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    strengths = dict.fromkeys(INSULTS, 1.0)
    if not 0 < toxic < total:
        return strengths
    share = toxic / total
    counts = stage(learned.select("label", "text").mapInPandas(_terms, "term string, label int")
                   .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("label").alias("all")),
                   "terms")
    rate = F.col("toxic") / F.col("all")
    ratio = (F.col("toxic") * F.log(rate / share) + F.when(
        F.col("toxic") < F.col("all"),
        (F.col("all") - F.col("toxic")) * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    chance = float(np.log(max(2, counts.count()))) + 2
    found = (counts.where((F.col("toxic") > 2) & (rate > share)).withColumn("ratio", ratio)
             .where((F.col("ratio") > chance) & (rate > 0.5))
             .select("term", rate.alias("rate")).collect())
    return strengths | {row["term"]: row["rate"] for row in found}


def _measured(strengths: dict[str, float]):
    def run(text: pd.Series) -> pd.Series:
        lexicon = Lexicon(strengths)
        return pd.Series([dense_features(body, lexicon) for body in text], dtype=object)
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic",
                   most_examples: int = 20_000,
                   score_column: str = "toxicity_score") -> DataFrame:
    """``docs`` with ``score_column``, the probability that a text is toxic.

    Lexicon, trees and calibration learn from at most ``most_examples`` labelled
    rows outside the held-out fold; a quarter of them, which the trees don't
    see, calibrates.  The text is the only input of a score.  NULL counts as an
    empty text, which has a score like any other.  Where the examples lack a
    class, the score is 1 for texts with a listed insult and 0 for others.
    Rows, columns and repeats stay as they are, but for a column named ``score_column``.
    """
    docs = docs.drop(score_column)
    inputs = docs.select(F.col(id_column).alias("id"), F.coalesce(
        F.col(text_column).cast("string"), F.lit("")).alias("text"))
    learned = stage(examples(inputs, labels.withColumnRenamed(id_column, "id"), label_column, "id",
                             most_examples), "toxicity_examples")
    to_calibrate = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(4)) == 0
    strengths = learn_lexicon(learned.where(~to_calibrate))
    measure = F.pandas_udf(_measured(strengths), "array<double>")
    vector = array_to_vector(measure(F.coalesce(F.col(text_column).cast("string"), F.lit(""))))
    table = stage(learned.select(F.col("label").cast("double").alias("label"), to_calibrate.alias(
        "calibrate"), measure("text").alias("values")), "toxicity_features").select(
        "label", "calibrate", array_to_vector("values").alias("features"))
    kinds = {(row[0], row[1]) for row in table.groupBy("calibrate", "label").count().collect()}
    if len(kinds) < 4:
        return docs.withColumn(score_column, F.when(
            vector_to_array(vector)[1] > 0, F.lit(1.0)).otherwise(0.0))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=5, maxBins=64).fit(
        table.where("not calibrate"))
    margin = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="margin").fit(
        trees.transform(table.where("calibrate")).select("label", margin.alias("margin")))
    bounds = [float(x) for x in calibration.boundaries]
    levels = [float(x) for x in calibration.predictions]

    def calibrated(probability: pd.Series) -> pd.Series:
        return pd.Series(np.interp(probability, bounds, levels))

    columns = [F.struct(*docs.columns).alias("row"), vector.alias("features")]
    scored = trees.transform(docs.select(*columns)).select("row", margin.alias("margin"))
    return scored.select("row.*", F.pandas_udf(calibrated, "double")("margin")
                         .alias(score_column))


def classify_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", threshold: float = 0.5, **options) -> DataFrame:
    """The id column, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    scored = score_toxicity(docs.select(id_column, text_column), labels, id_column, text_column,
                            **options)
    return scored.select(
        id_column, is_held_out(id_column).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= threshold).cast("int").alias("predicted"))
