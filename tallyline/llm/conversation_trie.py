"""The prefix trie of all conversations, built from sorted shards and a shared skeleton.

Conversations become paths of turn digests and are sorted into shards by path.
Members of a trie node lie side by side in that order, so a node that reaches
into two shards starts the path at which they were split.  The trie of those
splitter paths, the skeleton, is sent to all tasks: each finishes every other
node of its shard in one pass over the sorted rows and returns partial sums
for the skeleton's nodes, which are then added up.  However many
conversations share a node, no task reads more than its own shard.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.words import text_or_empty
from tallyline.sources.staging import stage

TURN_BYTES = 16  # of a turn's digest in a path

# A node is named by its depth and by its chain: the number of the first splitter that starts
# with it.  Nodes that a shard finishes have no chain.
NODES = ("chain int, depth int, parent_chain int, shard int, conv_id bigint, "
         "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved bigint, chars bigint, ends string")


def gather_turns(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each conversation: its id and its ``turns``, each with ``digest`` and ``chars``.

    Turns are ordered by number, a NULL first, then by role and text.  A NULL
    role or text counts as empty; rows without a conversation id are left out.
    """
    role, text = text_or_empty(role_column), text_or_empty(text_column)
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"))))

    def brief(x: Column) -> Column:
        whole = F.concat(F.length(x["role"]).cast("string"), F.lit(":"), x["role"], x["text"])
        return F.struct(F.substring(F.sha2(whole, 256), 1, 2 * TURN_BYTES).alias("digest"),
                        F.length(x["text"]).cast("bigint").alias("chars"))

    return (conversations.where(F.col(id_column).isNotNull()).groupBy(id_column)
            .agg(ordered.alias("turns"))
            .select(id_column, F.transform("turns", brief).alias("turns")))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN_BYTES
    low, high = 0, most // TURN_BYTES
    while high - low > 1:
        middle = (low + high) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle
    return low


class Skeleton:
    """The trie of the splitters: sorted pairs of path and conversation id.

    ``chains[k]`` lists, for splitter ``k``, pairs of a depth and the chain
    that its nodes belong to from that depth on.
    """

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.chains: list[list[tuple[int, int]]] = []
        for k, (path, _) in enumerate(splitters):
            if k == 0:
                self.chains.append([(0, 0)])
                continue
            known = _shared(splitters[k - 1][0], path)
            chain = [pair for pair in self.chains[-1] if pair[0] <= known]
            if len(path) > known * TURN_BYTES:
                chain.append((known + 1, k))
            self.chains.append(chain)

    def shard_of(self, path: bytes, conversation: int) -> int:
        return bisect_right(self.splitters, (path, conversation))

    def chain_of(self, splitter: int, depth: int) -> int:
        chain = self.chains[splitter]
        return chain[bisect_left(chain, (depth + 1,)) - 1][1]

    def joints(self) -> list[tuple[int, int, int]]:
        """For every chain, each chain above it and the deepest node there that leads to it."""
        found = []
        for k, chain in enumerate(self.chains):
            if chain[-1][1] == k:
                found += [(k, above, following[0] - 1)
                          for (_, above), following in zip(chain, chain[1:])]
        return found


class _Node:
    __slots__ = ("chain", "chars", "convs", "first", "ends", "children", "leaves", "saved",
                 "waiting")

    def __init__(self, chain: int | None, chars: int):
        self.chain, self.chars = chain, chars
        self.convs = self.children = self.leaves = self.saved = 0
        self.first, self.ends, self.waiting = None, [], []


class _Shard:
    """Walks the sorted conversations of one shard and keeps the nodes of the last one open."""

    def __init__(self, shard: int, skeleton: Skeleton):
        self.shard, self.skeleton = shard, skeleton
        self.sides = [k for k in (shard - 1, shard) if 0 <= k < len(skeleton.splitters)]
        self.path, self.open, self.rows = b"", [], []

    def add(self, conversation: int, path: bytes, chars: list[int]) -> None:
        depth = len(path) // TURN_BYTES
        if self.open:
            self.close(_shared(self.path, path) + 1)
        if len(self.open) <= depth:
            reach = [(_shared(self.skeleton.splitters[k][0], path), k) for k in self.sides]
            for level in range(len(self.open), depth + 1):
                chain = next((self.skeleton.chain_of(k, level) for shared, k in reach
                              if level <= shared), None)
                self.open.append(_Node(chain, chars[level - 1] if level else 0))
        node = self.open[-1]
        node.ends.append(conversation)
        node.convs += 1
        node.first = conversation if node.first is None else min(node.first, conversation)
        self.path = path

    def close(self, depth: int) -> None:
        """Finish all open nodes from ``depth`` on."""
        while len(self.open) > depth:
            node, level = self.open.pop(), len(self.open)
            above = self.open[-1] if self.open else None
            ends = ",".join(map(str, node.ends))
            if node.chain is None:
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * node.chars
                ends = hashlib.sha256(ends.encode()).hexdigest()
            row = [node.chain, level, above.chain if above else -1, self.shard, node.first, None,
                   node.convs, node.children, node.leaves, node.saved, node.chars, ends]
            for child in node.waiting:
                child[5] = node.first
            self.rows += node.waiting
            if above:
                above.convs += node.convs
                above.first = node.first if above.first is None else min(above.first, node.first)
            if above and node.chain is None:
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
            if above and above.chain is None:
                above.waiting.append(row)
            else:
                self.rows.append(row)


def _frame(rows: list[list]) -> pd.DataFrame:
    names = [column.split()[0] for column in NODES.split(", ")]
    table = pd.DataFrame(rows, columns=names, dtype=object)
    return table.astype({name: "Int64" for name in names if name != "ends"})


def _finish_shards(skeleton):
    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for batch in batches:
            for number, conversation, path, chars in zip(
                    batch["shard"], batch["id"], batch["path"], batch["chars"]):
                if shard is None or shard.shard != number:
                    if shard:
                        shard.close(0)
                        yield _frame(shard.rows)
                    shard = _Shard(number, skeleton.value)
                shard.add(conversation, path, chars)
            if shard and shard.rows:
                yield _frame(shard.rows)
                shard.rows = []
        if shard:
            shard.close(0)
            yield _frame(shard.rows)
    return finish


def _add_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each node of the skeleton from its partial sums, sorted by node and shard.

    The conversations that end at a node pass through its digest shard by
    shard, so they are never held together.
    """
    total, digest, some = None, None, False
    for batch in batches:
        done = []
        for row in batch.astype(object).values.tolist():
            if total is None or row[:2] != total[:2]:
                if total:
                    done.append(total[:-1] + [digest.hexdigest()])
                total, digest, some = row, hashlib.sha256(), False
            else:
                total[4] = min(total[4], row[4])
                total[6:10] = [a + b for a, b in zip(total[6:10], row[6:10])]
            if row[-1]:
                digest.update((("," if some else "") + row[-1]).encode())
                some = True
        yield _frame(done)
    if total:
        yield _frame([total[:-1] + [digest.hexdigest()]])


def _whole_subtrees(skeleton: Skeleton, nodes: DataFrame) -> DataFrame:
    """Add to every skeleton node the leaves and savings of the skeleton nodes below it.

    Sums run up each chain; a chain's total also counts at the joints that lead to it.
    """
    spark = nodes.sparkSession
    below = nodes.where("depth > 0").groupBy(
        F.col("parent_chain").alias("chain"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("inner_children"))
    own = nodes.join(below, ["chain", "depth"], "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("inner_children", F.lit(0))).withColumn(
        "n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint")).withColumn(
        "saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).drop("inner_children")
    joints = spark.createDataFrame(skeleton.joints(), "chain int, above int, depth int")
    parts = own.select("chain", "depth", "n_leaves", "saved")
    lifted = (parts.groupBy("chain").agg(F.sum("n_leaves").alias("n_leaves"),
                                         F.sum("saved").alias("saved"))
              .join(joints, "chain").select(F.col("above").alias("chain"), "depth", "n_leaves",
                                            "saved"))
    upward = Window.partitionBy("chain").orderBy(F.desc("depth"))
    sums = (parts.unionByName(lifted).groupBy("chain", "depth")
            .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
            .select("chain", "depth", F.sum("n_leaves").over(upward).alias("n_leaves"),
                    F.sum("saved").over(upward).alias("saved")))
    return own.drop("n_leaves", "saved").join(sums, ["chain", "depth"])


def prefix_trie(gathered: DataFrame, id_column: str = "conv_id",
                shards: int | None = None) -> DataFrame:
    """Every node of the trie of conversations: each distinct beginning, the empty one included.

    ``gathered`` has one row for each conversation with a whole-number id and
    its turns, as :func:`gather_turns` returns them; turns may be an empty
    array.  A node's members are the conversations that start with it.  It is
    returned with its smallest member ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that its subtree spares by storing shared
    turns once) and ``ends_sha256``, a digest of the ids of conversations that
    end there, ascending and joined by commas.  ``conv_id`` and ``depth`` find
    the node's text in any of its members.

    An empty table gives an empty result; NULL turns count as none.  ``shards``
    is the number of sorted shards (by default Spark's shuffle partitions); the
    driver holds eight sampled paths for each to choose where to split, and
    the skeleton has at most one path for each.
    """
    spark = gathered.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array().cast("array<struct<digest:string,chars:bigint>>"))
    paths = stage(gathered.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.unhex(F.array_join(F.transform(turns, lambda x: x["digest"]), "")).alias("path"),
        F.transform(turns, lambda x: x["chars"]).alias("chars")), "paths")
    sample = sorted((bytes(row["path"]), row["id"]) for row in paths.select("path", "id").orderBy(
        F.xxhash64("id"), "id").limit(8 * shards).collect())
    skeleton = Skeleton([sample[k * len(sample) // shards] for k in range(1, shards)]
                        if len(sample) > shards else [])
    shared = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conversation: pd.Series) -> pd.Series:
        return pd.Series([shared.value.shard_of(*pair) for pair in zip(path, conversation)],
                         dtype="int32")

    found = stage(paths.withColumn("shard", shard_of("path", "id"))
                  .repartitionById(shards, F.col("shard"))
                  .sortWithinPartitions("shard", "path", "id")
                  .mapInPandas(_finish_shards(shared), NODES), "nodes")
    partial = (found.where("chain IS NOT NULL").repartition("chain", "depth")
               .sortWithinPartitions("chain", "depth", "shard").mapInPandas(_add_partials, NODES))
    inner = stage(_whole_subtrees(skeleton, stage(partial, "skeleton")), "subtrees")
    parents = inner.select(F.col("chain").alias("parent_chain"),
                           (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    return (found.where("chain IS NULL").unionByName(inner.select(*found.columns))
            .join(F.broadcast(parents), ["parent_chain", "depth"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.col("ends").alias("ends_sha256")))
