"""Token ids as Parquet files that training jobs read in parts.

Each row holds a document's ids as a list column, encoded by dictionary, and
its position in the token stream, encoded as differences.  Files follow the id
order; row groups and pages are kept small enough, and are indexed, so that a
reader fetches a range of documents or only the metadata.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sources.staging import stage

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#doc_id": "false",
}


class Spelling(dict):
    """For ``str.translate``: letters as the tokenizer's model spells them, in lower case.

    A letter that lower-casing turns into more than letters becomes a space.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else None

    def __missing__(self, code: int) -> str:
        lower = chr(code).lower()
        self[code] = found = lower if self.split is None else "".join(
            piece for piece, _ in self.split(lower)) if lower.isalpha() else " "
        return found


class WordEncoder(dict):
    """The ids of each word under a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered.  If the tokenizer treats
    letters and the marks behind them apart, which a few samples show, such
    words go straight to its model, without normalising them again.
    """

    MARKS = ".,;:!?*&%$#"

    def __init__(self, definition: str, most_words: int = 300_000):
        super().__init__()
        self.older: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.most_words = most_words
        self.parts: dict[str, bytes] = {}
        self.spelling = Spelling(self.tokenizer)
        letters = "abcdefghijklmnopqrstuvwxyz"
        samples = [letters, letters.upper(), letters[::-1].title(), "the", "Was", "a", "X", "Été",
                   "straße", "ΣΑΣ", "слово"]
        self.direct = not any(token.content.isalpha() for token in
                              self.tokenizer.get_added_tokens_decoder().values()) and all(
            self._ids(word + marks) == self._letter_ids(word) + self._ids(marks)
            for word in samples for marks in ["", *self.MARKS, "!!", "&&&", "?!.", self.MARKS])

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letter_ids(self, letters: str) -> bytes | None:
        """The ids of a run of letters, or None if normalising changes more than their case."""
        if not letters.isascii() and not unicodedata.is_normalized("NFC", letters):
            return None
        spelled = letters.translate(self.spelling)
        if " " in spelled:
            return None
        found = self.parts.get(spelled)
        if found is None:
            ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
            self.parts[spelled] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _mark_ids(self, marks: str) -> bytes:
        if marks not in self.parts:
            self.parts[marks] = self._ids(marks)
        return self.parts[marks]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:  # words still in use come back from ``older``
            self.older = dict(self)
            self.clear()
            self.parts.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode_word(word)
        self[word] = ids
        return ids

    def _encode_word(self, text: str) -> bytes:
        stem = text.rstrip(self.MARKS)
        ids = self._letter_ids(stem) if self.direct and stem.isalpha() else None
        if ids is None:
            return self._ids(text)
        return ids if stem == text else ids + self._mark_ids(text[len(stem):])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, ``end_id`` behind each text, and how many each has.

        Every distinct word is looked up once; its ids are then copied to all its places.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = lists.flatten().dictionary_encode()
        found = [self[word] for word in words.dictionary.to_pylist()]
        table = np.frombuffer(b"".join(found), "<u4").astype(np.int32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = words.indices.to_numpy()
        counts = sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        ids = table[np.arange(ends[-1]) + np.repeat(shift, counts)]
        words_each = pc.list_value_length(lists).to_numpy()
        bounds = ends[np.concatenate([[0], np.cumsum(words_each)])]
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share known words."""
    return WordEncoder(definition)


def check_tokenizer(definition: str) -> None:
    """Raise an error for a tokenizer whose ids for a text are not those of its words in turn."""
    encoder = word_encoder(definition)
    for text in ("the quick brown fox", "Two  lines,\nand\ttabs. ", " 12 Été 34"):
        if encoder._ids(text) != b"".join(encoder[word] for word in text.split()):
            raise ValueError("the tokenizer joins words with the white space around them")


def _by_size(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most_bytes`` of text, or one text where that is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, end - start)


def _encoded(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in _by_size(batch):
                ids, lengths = encoder.encode(part.column("text"), end_id)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.full(len(part), shard, np.int32)),
                     pa.array(first + ends[:-1]), pa.array(lengths),
                     pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids))],
                    names=["id", "shard", "first", "n_tokens", "tokens"])
                first += int(ends[-1])
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending id order.

    ``end_id`` closes each document.  ``first`` is a document's position within
    its shard; shards follow each other in id order.  NULL and empty texts hold
    the end id alone, rows without an id come first, and repeated rows are
    written as often as they occur.  The driver reads the tokenizer's definition
    and sends it to the tasks; one that treats white space as part of words is refused.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    ordered = (docs.select(F.col(id_column).alias("id"),
                           F.col(text_column).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    check_tokenizer(definition)
    encoded = ordered.mapInArrow(_encoded(definition, end_id), (
        f"id {kind}, shard int, first long, n_tokens long, tokens array<int>"))
    encoded.withColumnRenamed("id", id_column).write.options(**WRITE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The documents in ``path`` with ``start``, the number of ids before each.

    Name the ``columns`` wanted besides to leave the others, such as the ids, unread.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = stage(sizes.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0))
                               .alias("base")), "shards")
    kept = files.columns if columns is None else columns
    return files.join(bases, "shard").select(
        *[F.col(name) for name in kept], (F.col("base") + F.col("first")).alias("start"))


def _checksums(tokens: pa.Array | pa.ChunkedArray) -> pa.Array:
    lists = tokens.combine_chunks() if isinstance(tokens, pa.ChunkedArray) else tokens
    ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    ends = lists.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def checksums(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``start``, ``n_tokens`` and the CRC-32 of the ids as 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), _checksums(batch.column(3))],
                names=[id_column, "start", "n_tokens", "ids_crc32"])
    kind = tokens.schema[id_column].dataType.simpleString()
    return tokens.select(id_column, "start", "n_tokens", "tokens").mapInArrow(
        run, f"`{id_column}` {kind}, start long, n_tokens long, ids_crc32 long")
