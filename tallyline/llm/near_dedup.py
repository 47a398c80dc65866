"""Near duplicates by SetSketch registers.

A sketch has one register per seed; each holds the truncated, exponentially
spaced minimum of a random value per shingle.  Sketches of parts merge by the
larger register, and equal registers are as likely as the sets are similar, so
bands of registers find candidates.  Inside a bucket, links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected
from tallyline.sources.staging import stage

# Registers count steps of this size below the scale; 1.001 keeps nearly all of
# the resolution of plain minima in 16 bits.
BASE, SCALE, TOP = 1.001, 20.0, 65534
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words_each`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words has one shingle, its whole sequence; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    table = pd.util.hash_array(np.array(list(index), dtype=object), categorize=False)
    hashes = table[ids]
    size = min(words_each, len(words))
    count = len(words) - size + 1
    value = np.full(count, np.uint64(size))
    with np.errstate(over="ignore"):
        for k in range(size):
            value = (value ^ hashes[k:k + count]) * _MIX
            value ^= value >> np.uint64(29)
    return np.unique(value)


@cache
def _seeds(registers: int) -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, registers, dtype=np.uint64) | np.uint64(1)


def registers_of(values: np.ndarray, registers: int) -> np.ndarray:
    """The sketch of a set of shingle hashes."""
    seeds = _seeds(registers)
    least = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, len(values), 2048):
            mixed = values[at:at + 2048, None] * seeds[None, :]
            least = np.minimum(least, mixed.min(axis=0))
    share = (least.astype(np.float64) + 1) / 2.0 ** 64
    steps = np.floor(1 - np.log(-np.log1p(-np.minimum(share, 1 - 1e-16)) / SCALE) / np.log(BASE))
    return np.clip(steps, 0, TOP + 1).astype(np.uint16)


def likely_similarity(one: np.ndarray, others: np.ndarray, n_one: int, n_others: np.ndarray
                      ) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from the registers of sets of known sizes.

    Registers are equal with probability J; of two different ones the larger
    belongs to a set in proportion to what only that set has.  For known sizes
    the joint likelihood depends on J alone, so it is searched on a grid.
    """
    equal = (others == one).sum(axis=1)
    above = (one > others).sum(axis=1)
    below = others.shape[1] - equal - above
    grid = np.linspace(0.01, 0.99, 50)
    union = (n_one + n_others[:, None]) / (1 + grid)
    only_one = np.maximum(union - n_others[:, None], 1e-9) / union
    only_other = np.maximum(union - n_one, 1e-9) / union
    score = (equal[:, None] * np.log(grid) + above[:, None] * np.log(only_one)
             + below[:, None] * np.log(only_other))
    return grid[score.argmax(axis=1)]


def promising(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a bucket some other set resembles, by their registers alone.

    The margin below the wanted similarity is over five standard errors.
    """
    share = percent / 100
    error = np.sqrt(share * (1 - share) / sketches.shape[1])
    lowest = share - 5.5 * error
    found = np.zeros(len(sketches), bool)
    for turn in range(len(sketches)):
        if found[turn]:
            continue
        close = np.flatnonzero((sketches == sketches[turn]).mean(axis=1) >= lowest - error)
        close = close[close != turn]
        if len(close):
            likely = likely_similarity(sketches[turn], sketches[close], sizes[turn], sizes[close])
            close = close[likely >= lowest]
            found[close] = True
            found[turn] = len(close) > 0
    return found


def _sketches(words_each: int, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                sets = [shingles(text, words_each) for text in part["text"]]
                keys, sketches = [], []
                for values in sets:
                    flat = registers_of(values, bands * rows)
                    sketches.append(flat.tobytes())
                    sketch = flat.reshape(bands, rows)
                    wide = np.zeros(bands, np.uint64)
                    with np.errstate(over="ignore"):
                        for column in range(rows):
                            wide = (wide + sketch[:, column] + np.uint64(1)) * _MIX
                            wide ^= wide >> np.uint64(31)
                        wide = (wide ^ np.arange(bands, dtype=np.uint64)) * _MIX
                    keys.append(wide.view(np.int64) if len(values) else [])
                yield pd.DataFrame({
                    "id": part["id"].array, "digest": part["digest"].array,
                    "n_shingles": [len(values) for values in sets],
                    "content": [_content(values) for values in sets],
                    "registers": sketches, "bands": keys})
    return run


def _content(values: np.ndarray) -> bytes | None:
    """An address of the whole set, equal only for equal sets."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def _confirm(words_each: int, percent: int):
    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        sketches = np.stack([np.frombuffer(x, np.uint16) for x in bucket["registers"]])
        kept = np.flatnonzero(promising(sketches, bucket["n_shingles"].to_numpy(), percent))
        links = []
        if len(kept) > 1:
            rows = bucket.iloc[kept].sort_values(["id", "digest"])
            nodes = rows[["id", "digest"]].to_numpy()
            links = [(*nodes[high], *nodes[low]) for high, low in links_within(
                np.arange(len(rows)), [shingles(text, words_each) for text in rows["text"]],
                percent)]
        return pd.DataFrame(links, columns=["high", "high_digest", "low", "low_digest"])
    return run


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one bucket which similar pairs connect.

    One set at a time is compared with all others.  Sets already in the
    largest group need no turn of their own: any pair that could still join
    two groups has a member outside it, whose turn comes.
    """
    sizes = np.array([len(values) for values in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(ids))
    waiting = np.ones(len(ids), bool)
    links = []
    turn = 0
    while turn is not None:
        waiting[turn] = False
        chosen = np.zeros(len(distinct), np.int32)
        chosen[flat[starts[turn]:starts[turn] + sizes[turn]]] = 1
        shared = np.add.reduceat(chosen[flat], starts)
        near = 100 * shared >= percent * (sizes + sizes[turn] - shared)
        for found in np.unique(group[near]):
            if found != group[turn]:
                other = np.flatnonzero(near & (group == found))[0]
                links.append((int(max(ids[turn], ids[other])), int(min(ids[turn], ids[other]))))
                group[group == found] = group[turn]
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(waiting & (group != largest))
        turn = int(left[0]) if len(left) else None
    return links


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                words_each: int = 5, percent: int = 80, bands: int = 24, rows: int = 5,
                block_shingles: int = 400_000) -> DataFrame:
    """For every document the smallest id that it reaches over similar documents.

    Documents are linked when their sets of ``words_each``-word shingles share
    at least ``percent`` per cent of their union.  With the default bands, a
    pair at exactly 80 per cent goes unseen with a chance below 1 in 10,000.

    Returns the id column, ``n_shingles``, ``component_id`` and ``kept`` (the
    document is the one its group keeps).  Documents without words are linked
    with nothing.  Repeated rows of one id and text appear once; different texts
    of one id are documents of their own.  Rows with a
    NULL id cannot be named by others: they come back once for each text, with
    a NULL component and kept.  An empty table gives an empty result; other
    columns are ignored.
    """
    return _grouped(docs, id_column, text_column, words_each, percent, bands, rows,
                    block_shingles).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept")


def _digest(text_column: str) -> Column:
    return F.xxhash64(F.col(text_column).cast("string"))


def _grouped(docs: DataFrame, id_column: str, text_column: str, words_each: int = 5,
             percent: int = 80, bands: int = 24, rows: int = 5,
             block_shingles: int = 400_000) -> DataFrame:
    """The result of ``near_groups`` with the digest that tells texts of one id apart."""
    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         _digest(text_column).alias("digest"),
                         F.col(text_column).cast("string").alias("text"))
    sketches = stage(source.mapInPandas(
        _sketches(words_each, bands, rows),
        "id long, digest long, n_shingles long, content binary, registers binary, bands array<long>"),
        "sketches")

    alike = stage(sketches.where("id is not null and content is not null").groupBy("content").agg(
        F.min(F.struct("id", "digest")).alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"), F.first("bands").alias("bands")), "classes")
    members = stage(alike.select("node", "n_shingles", F.explode("bands").alias("bucket")), "bands")
    # Most groups meet in many buckets with the same members: one of those is enough.
    buckets = (members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("weight"),
        F.min("node.id").alias("low"), F.max("node.id").alias("high"),
        F.expr("bit_xor(xxhash64(node))").alias("mark"),
        F.expr("bit_xor(xxhash64(node, 1))").alias("mark_2"))
        .where("members > 1")
        .groupBy("members", "low", "high", "mark", "mark_2")
        .agg(F.min("bucket").alias("bucket"), F.min("weight").alias("weight"))
        .select("bucket", F.ceil(F.col("weight") / block_shingles).cast("int").alias("blocks")))
    placed = members.join(stage(buckets, "buckets"), "bucket").select("bucket", "blocks", "node")
    # A large bucket is compared block against block, each pair of blocks in its own task.
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    spread = placed.withColumn("own", own).select(
        "bucket", "node", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.struct(F.least(F.col("own"), other).alias("one"),
                                   F.greatest(F.col("own"), other).alias("two")))).alias("pair"))
    placed = stage(spread.select("node", "bucket", "pair.one", "pair.two"), "placed")
    # The ids grow with the documents, so they are never broadcast.
    texts = stage(source.select(F.struct("id", "digest").alias("node"), "text")
                  .join(placed.select("node").distinct().hint("merge"), "node", "left_semi")
                  .dropDuplicates(["node"]), "texts")
    links = (texts.join(alike.select("node", "n_shingles", "registers").hint("merge"), "node")
             .join(placed.hint("merge"), "node")
             .select("bucket", "one", "two", "node.id", "node.digest", "n_shingles", "registers",
                     "text").groupBy("bucket", "one", "two")
             .applyInPandas(_confirm(words_each, percent),
                            "high long, high_digest long, low long, low_digest long"))
    roots = connected(links.select(*(
        F.struct(F.col(end).alias("id"), F.col(f"{end}_digest").alias("digest")).alias(end)
        for end in ("high", "low")))).withColumnRenamed("node", "linked")

    reached = (alike.join(roots, alike["node"] == roots["linked"], "left")
               .select("content", F.coalesce("root", "node").alias("root")))
    unique = sketches.select("id", "digest", "n_shingles", "content").distinct()
    return unique.join(stage(reached, "reached"), "content", "left").select(
        "id", "digest", "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("root.id", "id")).alias("component_id"),
        (F.col("id").isNull() | F.col("root").isNull()
         | (F.struct("id", "digest") == F.col("root"))).alias("kept"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, in all their columns.

    The one with the smallest id stays.  Repeated rows of one id and text count
    as one document, different texts of one id as several; rows with a NULL id
    all stay.
    """
    dropped = stage(_grouped(docs, id_column, text_column, **options).where("not kept").select(
        F.col("id").alias("dropped_id"), F.col("digest").alias("dropped_digest")), "dropped")
    named = docs.where(F.col(id_column).isNotNull())
    kept = named.join(dropped.hint("merge"), (F.col(id_column) == F.col("dropped_id"))
                      & (_digest(text_column) == F.col("dropped_digest")), "left_anti")
    return kept.dropDuplicates([id_column, text_column]).unionByName(
        docs.where(F.col(id_column).isNull()))
