"""Removes long strings that occur more than once, by sorting suffixes in shards.

Two equal strings of ``length`` bytes have the same anchor: the short gram
inside them whose hash is smallest.  Texts are cut into blocks, the runs of
strings that share an anchor, and a block's anchor names its shard, so strings
that could be equal meet in one task although no task sees all texts.

A shard needs an order only where an anchor stands in different blocks.  There
the suffixes at which strings start are sorted deep and shallow: a multikey
quicksort takes all of them eight bytes at a time to a shallow depth, then
blind tries order the groups that still agree.  Strings that end at one leaf
are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.words import text_or_empty
from tallyline.sources.staging import stage

PIECE = 1 << 20  # strings that start in one piece of a batch, taken at a time
SHALLOW = 32  # bytes that the multikey quicksort looks at
DIGEST_BYTES = 12

BLOCKS = ("key binary, owner bigint, start int, stop int, lead int, anchor bigint, name binary, "
          "copies int")
STRINGS = "name binary, copies int, key binary, start int, stop int"


# ---------------------------------------------------------------- cutting texts into blocks

def _anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes the place of its anchor, and each gram's hash."""
    count = len(data) - gram + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))  # the eight bytes from each
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(0, gram, 8):
        hashes ^= words[k:k + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    low = np.uint64(2 * PIECE - 1)
    least = (hashes & ~low) | np.arange(count, dtype=np.uint64)
    width, reach = length - gram + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    return (least & low).astype(np.int64), hashes.view(np.int64)


def _blocks(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Rows of text number, first string, end of strings, anchor's place and anchor's hash."""
    found, at = [np.empty((5, 0), dtype=np.int64)], 0
    while at + length <= len(data):
        piece = data[at:at + PIECE + length - 1]
        places, hashes = _anchors(piece, length, gram)
        borders = offsets[np.searchsorted(offsets, at, "right"):
                          np.searchsorted(offsets, at + len(places))] - at
        first = np.unique(np.concatenate(
            [[0], np.flatnonzero(places[1:] != places[:-1]) + 1, borders]))
        end = np.append(first[1:], len(places))
        last = at + len(piece) == len(data)
        following = len(data) if last else at + first[-1]
        if not last:  # the last block may go on in the next piece, which takes it from its start
            first, end = first[:-1], end[:-1]
        text = np.searchsorted(offsets, at + first, "right") - 1
        end = np.minimum(end, offsets[text + 1] - length + 1 - at)
        whole = end > first
        place = places[first]
        found.append(np.stack([text, at + first, at + end, at + place, hashes[place]])[:, whole])
        at = following
    return np.concatenate(found, axis=1)


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts, the end included."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _cut_texts(length: int, gram: int):
    """Blocks of all texts of a batch; equal blocks of a batch are returned once.

    A row without a name marks bytes that are known to repeat, from ``start`` to ``stop``.
    """
    schema = pa.schema([("key", pa.binary()), ("owner", pa.int64()), ("start", pa.int32()),
                        ("stop", pa.int32()), ("lead", pa.int32()), ("anchor", pa.int64()),
                        ("name", pa.binary()), ("copies", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _text_bytes(batch.column("text"))
            text, first, end, place, anchor = _blocks(data, offsets, length, gram)
            raw, names, known = memoryview(data), [], {}
            same = np.empty(len(text), dtype=np.int64)
            for k, (a, b) in enumerate(zip(first.tolist(), (end - 1 + length).tolist())):
                name = hashlib.blake2b(raw[a:b], digest_size=DIGEST_BYTES).digest()
                names.append(name)
                same[k] = known.setdefault(name, k)
            copies = np.bincount(same, minlength=len(text))
            repeated = np.flatnonzero(copies[same] > 1)
            once = np.flatnonzero(copies > 0)
            keys, owners = batch.column("key"), batch.column("owner")
            start = first - offsets[text]
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(text[once])), owners.take(pa.array(text[once])),
                pa.array(start[once], pa.int32()),
                pa.array((start + end - first)[once], pa.int32()),
                pa.array((place - first)[once], pa.int32()), pa.array(anchor[once]),
                pa.array([names[k] for k in once.tolist()], pa.binary()),
                pa.array(np.minimum(copies[once], 2), pa.int32())], schema=schema)
            # Neighbouring blocks that repeat become one row.
            a, b, of = start[repeated], (start + end - first - 1 + length)[repeated], text[repeated]
            new = np.append(True, (of[1:] != of[:-1]) | (a[1:] > b[:-1]))[:len(a)]
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(a))[:len(heads)] - 1
            none = pa.nulls(len(heads))
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(of[heads])), owners.take(pa.array(of[heads])),
                pa.array(a[heads], pa.int32()), pa.array(b[tails], pa.int32()),
                none.cast(pa.int32()), pa.array(anchor[repeated][heads]),
                none.cast(pa.binary()), none.cast(pa.int32())], schema=schema)
    return cut


# ---------------------------------------------------------------- sorting suffixes

def _shallow(data: np.ndarray, starts: np.ndarray, group: np.ndarray,
             depth: int) -> Iterator[np.ndarray]:
    """Multikey quicksort of all groups at once, eight bytes a step, down to ``depth`` bytes.

    Yields the members of each group that still agree.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    member = np.arange(len(starts))
    for at in range(0, depth, 8):
        word = words[starts[member] + at].astype(np.uint64)
        order = np.lexsort((word, group))
        member, group, word = member[order], group[order], word[order]
        new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))[:len(member)]
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)[:len(member)]
        member, group = member[~alone], group[~alone]
    return np.split(member, np.flatnonzero(group[1:] != group[:-1]) + 1) if len(member) else []


def _agreement(a: bytes, b: bytes) -> int:
    """How many bytes two different strings of one length have in common at their start."""
    apart = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (apart.bit_length() + 7) // 8


def _deep(strings: list[bytes]) -> list[list[int]]:
    """Sorts strings by a blind trie and returns the numbers of equal ones together.

    An inner node holds the depth at which its strings part and a branch for
    each byte there.  A string goes down blindly, is compared with the one leaf
    it meets, and branches off where they part.
    """
    leaves, root = [[0]], 0  # a leaf is its number in ``leaves``, an inner node a tuple
    for k in range(1, len(strings)):
        string, node = strings[k], root
        while type(node) is tuple:
            node = node[1].get(string[node[0]]) if string[node[0]] in node[1] else next(
                iter(node[1].values()))
        other = strings[leaves[node][0]]
        if other == string:
            leaves[node].append(k)
            continue
        depth = _agreement(string, other)
        above, node = None, root
        while type(node) is tuple and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        leaves.append([k])
        if type(node) is tuple and node[0] == depth:
            node[1][string[depth]] = len(leaves) - 1
            continue
        branch = (depth, {other[depth]: node, string[depth]: len(leaves) - 1})
        if above is None:
            root = branch
        else:
            above[1][string[above[0]]] = branch
    return leaves


def _equal_strings(blocks: list[tuple], length: int) -> Iterator[tuple]:
    """Rows of ``STRINGS`` for what repeats among the blocks of some whole shards.

    Blocks of a shard that was split also return each of their strings once, by
    its digest, to be compared with the shard's other parts.
    """
    raw = b"".join(x["bytes"] for x in blocks) + b"\0" * 8
    sizes = np.array([len(x["bytes"]) for x in blocks])
    counts = sizes - length + 1
    number = np.repeat(np.arange(len(blocks)), counts)
    within = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    shard = {}
    shards = np.array([shard.setdefault(x["shard"], len(shard)) for x in blocks])
    leads = np.array([x["lead"] for x in blocks])
    # Equal strings have their anchor at the same place.
    group = shards[number] * 4 * length + leads[number] - within + length
    low, high = np.full(len(blocks), length), np.full(len(blocks), -1)
    split = np.array([x["split"] for x in blocks])
    twice = np.zeros(len(number), dtype=bool)
    spare = np.zeros(len(number), dtype=bool)  # equal to a string that is returned
    depth = min(SHALLOW, length // 8 * 8)
    for members in _shallow(np.frombuffer(raw, dtype=np.uint8), starts, group, depth):
        members = members.tolist()
        for leaf in _deep([raw[s:s + length] for s in starts[members].tolist()]):
            if len(leaf) > 1:
                equal = [members[k] for k in leaf]
                twice[equal] = True
                spare[equal[1:]] = True
    np.minimum.at(low, number[twice], within[twice])
    np.maximum.at(high, number[twice], within[twice])
    for k in np.flatnonzero(high >= 0).tolist():
        x = blocks[k]  # all its strings hold the anchor, so those that repeat make one run
        yield (x["key"] + x["start"].to_bytes(4, "big"), 2, x["key"], x["start"] + int(low[k]),
               x["start"] + int(high[k]) + length)
    for k in np.flatnonzero(split[number] & ~spare).tolist():
        x, at = blocks[number[k]], starts[k]
        begin = x["start"] + int(within[k])
        yield (hashlib.blake2b(raw[at:at + length], digest_size=DIGEST_BYTES).digest(),
               2 if twice[k] or x["repeated"] else 1, x["key"], begin, begin + length)


def _sort_shards(length: int, most_bytes: int = 1 << 20):
    """Sorts whole shards, several small ones at a time."""
    names = [column.split()[0] for column in STRINGS.split(", ")]
    types = [pa.binary(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]

    def table(blocks: list[tuple]) -> pa.RecordBatch:
        rows = list(_equal_strings(blocks, length))
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] if rows
            else [pa.array([], kind) for kind in types], names=names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for block in batch.to_pylist():
                block["shard"] = (block["anchor"], block["salt"], block["part"])
                if size > most_bytes and block["shard"] != waiting[-1]["shard"]:
                    yield table(waiting)
                    waiting, size = [], 0
                waiting.append(block)
                size += len(block["bytes"])
        if waiting:
            yield table(waiting)
    return sort


def _take_blocks(length: int):
    """The bytes of the listed blocks of each text."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _text_bytes(batch.column("text"))
            rows = []
            for start, owner, key, blocks in zip(
                    offsets.tolist(), batch.column("owner").to_pylist(),
                    batch.column("key").to_pylist(), batch.column("blocks").to_pylist()):
                for x in blocks:
                    if x.pop("owner") == owner:
                        x["key"] = key
                        x["bytes"] = data[start + x["start"]:
                                          start + x.pop("stop") - 1 + length].tobytes()
                        rows.append(x)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("anchor", pa.int64()), ("salt", pa.int32()), ("part", pa.int32()),
                ("split", pa.bool_()), ("repeated", pa.bool_()), ("lead", pa.int32()),
                ("key", pa.binary()), ("start", pa.int32()), ("bytes", pa.binary())]))
    return take


# ---------------------------------------------------------------- removing what repeats

def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = _text_bytes(batch.column("text"))
        kept, spans_each = [], []
        for start, stop, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                      batch.column("spans").to_pylist()):
            merged = []
            for span in sorted((x["start"], x["stop"]) for x in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *[edge for span in merged for edge in span], stop - start]
            kept.append(b"".join(data[start + a:start + b].tobytes()
                                 for a, b in zip(edges[::2], edges[1::2])))
            spans_each.append([{"start": a, "stop": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
             pa.array(spans_each, pa.list_(pa.struct([("start", pa.int32()),
                                                      ("stop", pa.int32())])))],
            names=["id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 200, gram: int = 32, most_together: int = 1000,
                   salts: int = 64) -> DataFrame:
    """Every text without the bytes that lie in a repeated string of ``length`` bytes.

    A string repeats if it also starts elsewhere, in the same text or another,
    overlaps included; strings never cross texts and are judged on the texts as
    given, so all places of a repeated string are removed.  Returns the id
    column, ``n_bytes`` of the text in UTF-8, the bytes ``kept`` and the
    ``removed`` spans (``start`` and ``stop`` in bytes, none touching another).
    A cut can fall inside a character, so ``kept`` is binary.

    A NULL text counts as empty; rows with a NULL or repeated id are judged
    like any other; an empty table gives an empty result; other columns are
    ignored.  ``gram``, a multiple of 8 of at most ``length``, is the size of an anchor.

    A shard of more than ``most_together`` different blocks is sorted in parts
    whose strings are then compared by digest.  Anchors that a sample of the
    texts shows to be very common are spread over ``salts`` groups beforehand;
    the sample decides where blocks meet, never what repeats.  Texts with very
    many copies are spread likewise.
    """
    text = text_or_empty(text_column)
    key = F.coalesce(F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES)), F.lit(b""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), key.alias("key"),
                        F.xxhash64(id_column).alias("owner"))
    # Texts with very many copies, which joins by key would send to one task.
    copied = stage(texts.groupBy("key").count().where(F.col("count") > most_together)
                   .orderBy(F.desc("count")).limit(10_000).select("key", F.lit(True).alias("copied")),
                   "copied_texts")
    spread = texts.join(F.broadcast(copied), "key", "left").select(
        "id", "text", "key", "owner",
        F.coalesce(F.when(F.col("copied"), F.pmod("owner", F.lit(salts)).cast("int")), F.lit(0))
        .alias("place"))

    def everywhere(found: DataFrame) -> DataFrame:
        """Rows by key, once for each place that the key's texts are spread over."""
        places = F.when(F.col("copied"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
            F.array(F.lit(0)))
        return found.join(F.broadcast(copied), "key", "left").withColumn(
            "place", F.explode(places)).drop("copied")

    cut = _cut_texts(length, gram)
    common = (texts.sample(1 / salts, seed=1).select("key", "owner", "text")
              .mapInArrow(cut, BLOCKS).where("name IS NOT NULL").groupBy("anchor")
              .agg(F.count_distinct("name").alias("blocks"))
              .where(F.col("blocks") * salts > 2 * most_together)
              .orderBy(F.desc("blocks")).limit(10_000).select("anchor", F.lit(True).alias("common")))
    blocks = (texts.select("key", "owner", "text").mapInArrow(cut, BLOCKS)
              .join(F.broadcast(common), "anchor", "left")
              .withColumn("common", F.coalesce("common", F.lit(False)))
              .withColumn("salt", F.when(F.col("common"), F.pmod(F.hash("name"), F.lit(salts)))
                          .otherwise(0))
              .repartition("anchor", "salt"))  # serves both windows below
    alike = Window.partitionBy("anchor", "salt", "name")
    group = Window.partitionBy("anchor", "salt")
    is_block = F.col("name").isNotNull()
    judged = (blocks
              .withColumn("repeated", ~is_block | (F.sum("copies").over(alike) > 1))
              .withColumn("leads", is_block & (F.row_number().over(
                  alike.orderBy("key", "start")) == 1))
              .withColumn("different", F.sum(F.col("leads").cast("int")).over(group))
              .withColumn("open", F.max(F.col("leads") & ~F.col("repeated")).over(group))
              .withColumn("compared", F.col("leads") & (
                  F.col("common") | (F.col("open") & (F.col("different") > 1))))
              .where("repeated OR compared")
              .withColumn("part", F.when(F.col("different") > most_together, F.pmod(
                  F.hash("key", "start"), F.ceil(F.col("different") / most_together)
                  .cast("int"))).otherwise(0))
              .select("key", "owner", "start", "stop", "lead", "anchor", "salt", "part",
                      (F.col("common") | (F.col("different") > most_together)).alias("split"),
                      "repeated", "compared", is_block.alias("is_block")))
    judged = stage(judged, "judged_blocks")

    listed = judged.where("compared").groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "salt", "part", "split", "repeated", "lead", "start", "stop", "owner"))
        .alias("blocks"))
    # Both joins take the same columns of ``spread``, so its shuffle is done once.
    strings = (spread.join(everywhere(listed), ["key", "place"]).select("id", "key", "owner", "text", "blocks")
               .mapInArrow(_take_blocks(length),
                           "anchor bigint, salt int, part int, split boolean, repeated boolean, "
                           "lead int, key binary, start int, bytes binary")
               .repartition("anchor", "salt", "part")
               .sortWithinPartitions("anchor", "salt", "part")
               .mapInArrow(_sort_shards(length), STRINGS))
    equal = (strings.groupBy("name").agg(
        F.sum("copies").alias("copies"),
        F.collect_list(F.struct("key", "start", "stop")).alias("places"))
        .where("copies > 1").select(F.inline("places")))
    whole = judged.where("repeated").select("key", "start", F.when(
        F.col("is_block"), F.col("stop") - 1 + length).otherwise(F.col("stop")).alias("stop"))
    spans = whole.unionByName(equal).distinct().groupBy("key").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return (spread.join(everywhere(spans), ["key", "place"], "left")
            .select("id", "owner", "text", "spans")
            .mapInArrow(_remove_spans, f"id {id_type}, n_bytes bigint, kept binary, "
                        "removed array<struct<start:int,stop:int>>")
            .withColumnRenamed("id", id_column))
