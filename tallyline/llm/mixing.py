"""Mixing sources to target weights in blocks of a fixed number of words.

The texts of each source, one after another in id order, form a stream that is
cut into blocks.  Every output shard draws how many blocks it takes of each
source; a source's draws run through pseudorandom permutations of its blocks,
so no block comes twice before all have come once.  Draws and blocks meet in a
join on source and block number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.words import WORD, text_or_empty, word_count
from tallyline.sources.staging import stage


def targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a capped source cannot take is shared again among the others by weight.
    """
    result = [0.0] * len(sizes)
    open_, rest = [k for k, size in enumerate(sizes) if size > 0], float(sum(sizes))
    while open_:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if rest * weights[k] / total > most * sizes[k]]
        if not full:
            for k in open_:
                result[k] = rest * weights[k] / total
            break
        for k in full:
            result[k] = most * sizes[k]
        rest -= sum(result[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return result


def permuted(index: np.ndarray, size: int, seed: int, back: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` puts each index.

    Four Feistel rounds permute the next power of four; results outside the
    range are permuted again until they fall inside.  ``back`` gives the index
    that the permutation puts at each place.
    """
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(0, 1 << 62, 4, dtype=np.uint64)

    def scrambled(part: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = (part + key) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(17)) & mask

    def once(value: np.ndarray) -> np.ndarray:
        left, right = value >> np.uint64(half), value & mask
        for key in reversed(keys) if back else keys:
            if back:
                left, right = right ^ scrambled(left, key), left
            else:
                left, right = right, left ^ scrambled(right, key)
        return (left << np.uint64(half)) | right

    with np.errstate(over="ignore"):
        value = once(index.astype(np.uint64))
        outside = value >= size
        while outside.any():
            value[outside] = once(value[outside])
            outside = value >= size
    return value.astype(np.int64)


def _draw_counts(size: int, target: int, block_words: int, seed: int) -> tuple[int, int]:
    """Blocks to draw of a source for ``target`` words, and the words of the last one.

    Whole passes take every block.  In the pass that ends early, the source's
    short last block may or may not be among those drawn.
    """
    blocks = -(-size // block_words)
    passes, rest = divmod(target, size)
    if not rest:
        return passes * blocks, 0
    short = size - (blocks - 1) * block_words
    at = int(permuted(np.array([blocks - 1]), blocks, seed + passes, back=True)[0])
    count = -(-rest // block_words)
    if at < count and (count - 1) * block_words + short < rest:
        count += 1
    before = (count - 1) * block_words - (block_words - short) * (at < count - 1)
    return passes * blocks + count, rest - before


def _slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The block that each draw of a shard stands for."""
    for batch in batches:
        for draw in batch.itertuples(index=False):
            for start in range(draw.first, draw.first + draw.count, 100_000):
                slot = np.arange(start, min(start + 100_000, draw.first + draw.count))
                passes, index = np.divmod(slot, draw.blocks)
                block = np.empty_like(index)
                for number in np.unique(passes):
                    now = passes == number
                    block[now] = permuted(index[now], draw.blocks, draw.seed + int(number))
                yield pd.DataFrame({
                    "source_rank": draw.source_rank, "block": block, "pass": passes,
                    "shard": draw.shard,
                    "words": np.where(slot == draw.draws - 1, draw.last, 0)})


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows of the same id told apart by a number that any later reading repeats."""
    return docs.withColumn("copy_no", F.row_number().over(
        Window.partitionBy("id").orderBy("digest"))).drop("digest")


def mix_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              source_column: str = "source", weights: tuple[float, ...] = (1, 2, 3),
              most: float = 3.0, block_words: int = 512, shard_blocks: int = 65_536,
              seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Which words of which document the mixture takes.

    Sources in code-point order, NULL last, weigh ``weights``, repeating.  They
    share the size of the whole input; no source gives more than ``most`` times
    its own words.

    Returns two tables.  The first has a row for each input row: the id,
    ``copy_no`` (tells repeated ids apart), ``size`` in words, the source's
    ``source_size`` and ``target``.  The second has a row for each stretch taken:
    the id, ``copy_no``, ``shard``, ``pass``, ``first`` and ``last`` word
    (exclusive).  NULL and empty texts have size 0 and are never taken; an
    empty table gives two empty ones; other columns are ignored.  The driver
    holds one number for each source and for each shard and source.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"),
                         F.col(source_column).cast("string").alias("source"))
    sized = stage(narrow.select(
        "id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("source", "text").alias("digest")), "sizes")
    sized = _numbered(sized)

    totals = sorted(((row["source"], row["size"]) for row in
                     sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [size for _, size in totals]
    shares = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], most)
    sources = spark.createDataFrame(
        [(k, name, size, share) for k, ((name, size), share) in enumerate(zip(totals, shares))],
        "source_rank int, source string, source_size long, target double")
    sized = sized.join(sources.withColumnRenamed("source", "name"),
                       F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # Word positions in each source's stream: sums over ranges of ids, then within a range.
    lined = stage(sized.repartitionByRange("source_rank", "id", "copy_no")
                  .sortWithinPartitions("source_rank", "id", "copy_no")
                  .withColumn("part", F.spark_partition_id()), "lined")
    parts = lined.groupBy("source_rank", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source_rank").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select("source_rank", "part", F.coalesce(
        F.sum("part_size").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_rank", "part").orderBy("id", "copy_no").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (lined.where("size > 0")
              .withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, ["source_rank", "part"])
              .withColumn("start", F.col("start") + F.col("base")))

    draws = []
    for rank, (size, share) in enumerate(zip(sizes, shares)):
        if size and int(share):
            count, last = _draw_counts(size, int(share), block_words, seed + 1000 * rank)
            draws.append((rank, count, last, -(-size // block_words), seed + 1000 * rank))
    slots = (spark.createDataFrame(_shard_draws(draws, shard_blocks, seed), (
        "shard long, source_rank int, first long, count long, draws long, last long, "
        "blocks long, seed long"))
        .repartition("shard", "source_rank").mapInPandas(
        _slots, "source_rank int, block long, pass long, shard long, words long"))
    pieces = placed.select(
        "id", "copy_no", "source_rank", "start", "size", F.explode(F.sequence(
            F.floor(F.col("start") / block_words),
            F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    block_start = F.col("block") * block_words
    block_end = block_start + F.when(F.col("words") > 0, F.col("words")).otherwise(block_words)
    # Draws grow with the input, so they are never broadcast.
    taken = (pieces.join(slots.hint("merge"), ["source_rank", "block"])
             .select("id", "copy_no", "shard", "pass",
                     (F.greatest(block_start, "start") - F.col("start")).alias("first"),
                     (F.least(block_end, F.col("start") + F.col("size")) - F.col("start"))
                     .alias("last"))
             .where("first < last"))
    return (lined.select(F.col("id").alias(id_column), "copy_no", "size", "source_size", "target"),
            taken.withColumnRenamed("id", id_column))


def _shard_draws(draws: list[tuple], shard_blocks: int, seed: int) -> list[tuple]:
    """How many blocks of each source every shard takes.

    The counts are multinomial draws under the condition that all shards
    together take exactly the blocks each source owes.
    """
    rng = np.random.default_rng(seed)
    left = np.array([draw[1] for draw in draws], np.int64)
    given = np.zeros(len(draws), np.int64)
    result, shard = [], 0
    while left.sum():
        counts = left.copy() if left.sum() <= shard_blocks else rng.multivariate_hypergeometric(
            left, shard_blocks, method="marginals")
        result += [(shard, rank, int(given[k]), int(counts[k]), total, last, blocks, own)
                   for k, (rank, total, last, blocks, own) in enumerate(draws) if counts[k]]
        given += counts
        left -= counts
        shard += 1
    return result


def taken_words(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Every input row with its size, its source's size and target, and the words taken of it."""
    rows, stretches = mix_words(docs, id_column, **options)
    taken = stretches.groupBy(id_column, "copy_no").agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"))
    taken = taken.select(F.col(id_column).alias("taken_id"), F.col("copy_no").alias("taken_no"),
                         "taken")
    return (rows.join(taken, F.col(id_column).eqNullSafe(F.col("taken_id"))
                      & (F.col("copy_no") == F.col("taken_no")), "left")
            .select(id_column, "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def _cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """The stretches of words from ``first`` to ``last``, as the text spaces them."""
    def one(body: str, starts: np.ndarray, ends: np.ndarray) -> str:
        words = [match.span() for match in re.finditer(WORD, body)]
        if len(starts) and starts[0] == 0 and ends[-1] == len(words) and (
                starts[1:] == ends[:-1]).all():
            return body
        return "\n".join(body[words[a][0]:words[b - 1][1]] for a, b in zip(starts, ends))
    return pd.Series([one(*row) for row in zip(text, first, last)], dtype=object)


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", **options) -> DataFrame:
    """The mixture as documents: a row for each pass in which a document is taken.

    A document taken whole keeps its text; one of which a pass takes some blocks
    keeps those stretches of words.  Documents that are not taken go.  Columns
    are those of ``docs``.  Options are those of ``mix_words``.
    """
    _, stretches = mix_words(docs, id_column, text_column, source_column, **options)
    passes = stretches.groupBy(id_column, "copy_no", "pass").agg(
        F.sort_array(F.collect_list("first")).alias("firsts"),
        F.sort_array(F.collect_list("last")).alias("lasts"))
    keys = [F.xxhash64("id").alias("key"), F.hash("id").alias("key_2")]
    passes = stage(passes.withColumnRenamed(id_column, "id").select(
        *keys, F.col("copy_no").alias("taken_no"), "firsts", "lasts"), "passes")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"),
                       F.xxhash64(F.col(source_column).cast("string"), text_or_empty(text_column))
                       .alias("digest")).select("row", "digest", *keys)
    numbered = rows.withColumn("copy_no", F.row_number().over(
        Window.partitionBy("key", "key_2").orderBy("digest")))
    # The number is compared as a difference, which leaves the texts where the window put them.
    joined = numbered.join(passes.hint("merge"), ["key", "key_2"]).where(
        F.col("copy_no") - F.col("taken_no") == 0)
    text = F.pandas_udf(_cut, "string")(F.col("row")[text_column], "firsts", "lasts")
    return joined.select(*[
        (text if name == text_column else F.col("row")[name]).alias(name) for name in docs.columns])
