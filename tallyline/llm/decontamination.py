"""Benchmark decontamination with a BM25 index of test items.

Test items are few and documents are many, so the items are indexed and every
passage of every document is a query.  A word's postings list the items that
hold it, in blocks with the largest score of each.  A search moves from pivot to
pivot: to the next block in which the passage's words could together reach the
threshold.  Blocks between are skipped, and only a pivot's postings are added up.
What is retrieved is verified: the document must repeat the item's question and
its answer word by word.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
_PUNCTUATION = string.punctuation.encode()
_MARKS = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates words as white space does."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_MARKS).split()


def question_and_answer(words: list[bytes], answer_share: float = 0.25
                        ) -> tuple[list[bytes], list[bytes]]:
    """An item's leading part and its last quarter, which holds the answer."""
    cut = len(words) - max(1, round(len(words) * answer_share))
    return words[:cut], words[cut:]


def runs(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words, or the whole if it is shorter."""
    size = min(size, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()


class ItemIndex:
    """Inverted BM25 lists of test items, cut into blocks with each word's largest score.

    Scores are shares of what an item scores when a passage holds all of it, so
    one threshold suits long and short items.  Items of fewer than
    ``fewest_words`` are left out, as any text may hold them by chance.
    """

    def __init__(self, items: list[tuple[int, str]], blocks: int = 64, fewest_words: int = 5):
        split = [(item_id, split_words(text)) for item_id, text in items]
        self.items = [(item_id, words) for item_id, words in split if len(words) >= fewest_words]
        counts = [Counter(words) for _, words in self.items]
        holders = Counter(word for count in counts for word in count)
        self.vocabulary = {word: k for k, word in enumerate(holders)}
        mean = sum(len(words) for _, words in self.items) / max(1, len(self.items))
        per_block = max(1, -(-len(self.items) // blocks))
        self.starts = np.arange(0, len(self.items) + per_block, per_block)  # of the blocks
        self.most = np.zeros((len(holders), max(1, len(self.starts) - 1)), np.float32)
        lists = []
        for number, count in enumerate(counts):
            terms = np.array([self.vocabulary[word] for word in count])
            times = np.array(list(count.values()), float)
            holding = np.array([holders[word] for word in count], float)
            rarity = np.log(1 + (len(counts) - holding + 0.5) / (holding + 0.5))
            length = len(self.items[number][1]) / mean
            scores = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * length))
            scores /= scores.sum()
            lists.append((terms, np.full(len(terms), number), scores))
            block = number // per_block
            self.most[terms, block] = np.maximum(self.most[terms, block], scores)
        terms, self.held_by, self.scores = (
            np.concatenate(column) for column in zip(*lists)) if lists else np.empty((3, 0))
        order = np.lexsort((self.held_by, terms))
        terms, self.held_by, self.scores = terms[order], self.held_by[order], self.scores[order]
        # Where each word's postings of each block begin, and where its last ones end.
        self.cuts = np.searchsorted(terms * len(self.starts) + self.held_by // per_block, np.arange(
            len(holders))[:, None] * len(self.starts) + np.arange(len(self.starts)))
        self.highest = self.most.max(axis=1) if len(holders) else np.zeros(1, np.float32)
        self.parts = [tuple(runs(part, 5) for part in question_and_answer(words))
                      for _, words in self.items]

    def search(self, terms: np.ndarray, share: float) -> list[int]:
        """Items of which the passage's distinct ``terms`` reach ``share`` of the full score."""
        found = []
        for pivot in np.flatnonzero(self.most[terms].sum(axis=0) >= share * 0.9999).tolist():
            begin, end = self.cuts[terms, pivot], self.cuts[terms, pivot + 1]
            count = end - begin
            postings = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            first = self.starts[pivot]
            sums = np.bincount((self.held_by[postings] - first).astype(np.int64),
                               self.scores[postings])
            found += (first + np.flatnonzero(sums >= share * (1 - 1e-9))).tolist()
        return found


def matcher(index: ItemIndex, window: int = 128, share: float = 0.6, overlap: float = 0.6):
    """A function that finds the items a text repeats: number, and shares of question and answer."""
    reach = max((len(words) for _, words in index.items), default=1)
    size = max(window, 2 * reach)  # passages overlap by half, so one holds any whole item

    def matches(text: str | None) -> list[tuple[int, float, float]]:
        words = split_words(text)
        terms = np.fromiter(map(index.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        weights = np.where(terms >= 0, index.highest[terms], 0.0)
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        best: dict[int, tuple[float, float]] = {}
        for start in range(0, max(1, len(words) - size // 2), size // 2):
            end = min(start + size, len(words))
            if sums[end] - sums[start] < share:
                continue
            passage = terms[start:end]
            found = index.search(np.unique(passage[passage >= 0]), share)
            if not found:
                continue
            present = runs(words[start:end], 5)
            shorter = {}
            for number in found:
                parts = []
                for part in index.parts[number]:
                    long = len(next(iter(part), ()))
                    if long not in (0, 5) and long not in shorter:
                        shorter[long] = runs(words[start:end], long)
                    held = present if long == 5 else shorter.get(long, set())
                    parts.append(len(part & held) / len(part) if part else 1.0)
                if min(parts) >= overlap:
                    best[number] = max(best.get(number, (0.0, 0.0)), tuple(parts))
        return [(index.items[number][0], *parts) for number, parts in sorted(best.items())]

    return matches


def _search(index: ItemIndex, **options):
    matches = matcher(index, **options)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["id"], batch["text"])
                    for match in matches(text)]
            yield pd.DataFrame(rows, columns=["id", "item_id", "question", "answer"])
    return run


def item_shards(items: DataFrame, item_id_column: str = "item_id", text_column: str = "text",
                shard_bytes: int = 2 << 20) -> Iterator[ItemIndex]:
    """Indexes of at most ``shard_bytes`` of item text each (or one item).

    An index is sent to all tasks, so its size must not depend on the number of
    items.  Items without id or words are left out, repeated ones taken once.
    """
    rows = (items.select(F.col(item_id_column).cast("long").alias("item_id"),
                         F.col(text_column).cast("string").alias("text"))
            .where("item_id is not null and trim(text) <> ''").distinct()
            .orderBy("item_id", "text").toLocalIterator())
    shard, size = [], 0
    for row in rows:
        if shard and size + len(row["text"]) > shard_bytes:
            yield ItemIndex(shard)
            shard, size = [], 0
        shard.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if shard:
        yield ItemIndex(shard)


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", item_id_column: str = "item_id",
                 shard_bytes: int = 2 << 20, **options) -> DataFrame:
    """Pairs of a document and a test item that it repeats.

    A passage (``window`` words at least) is retrieved when its BM25 score
    reaches ``share`` of what the whole item would score, and counts when it
    holds at least ``overlap`` of the five-word runs of both the item's question
    and its answer.  Returns the id column, the item's id and the shares
    ``question`` and ``answer``.

    NULL and empty documents or items match nothing, nor do items of fewer than
    five words, which any text may hold.  Repeated documents each
    give their pairs.  Empty tables give an empty result; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).cast("string").alias("text"))
    shape = "id long, item_id long, question double, answer double"
    result = docs.sparkSession.createDataFrame([], shape)
    for index in item_shards(items, item_id_column, shard_bytes=shard_bytes):
        result = result.union(texts.mapInPandas(_search(index, **options), shape))
    return result.select(F.col("id").alias(id_column), F.col("item_id").alias(item_id_column),
                         "question", "answer")


def _is_clean(matches):
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([not matches(text) for text in texts], dtype=bool)
    return run


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", **options
                  ) -> DataFrame:
    """The rows of ``docs`` that repeat no test item, in all their columns.

    The rules are those of :func:`contaminated`; each row is judged where it is.
    """
    for index in item_shards(items):
        is_clean = F.pandas_udf(_is_clean(matcher(index, **options)), "boolean")
        docs = docs.where(is_clean(F.col(text_column).cast("string")))
    return docs
