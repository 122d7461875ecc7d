"""Byte-level byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from cinesift.llm.texts import UNIT, pieces, slices
from cinesift.tables import read_table

# How the published rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_UNITS = 700_000
LONG_WORD = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte string -> rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: join the neighbours of lowest rank, leftmost first, as long as any has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    last = len(ranks) + 1 << 32
    pairs = [ranks.get(a + b, last) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < last:
        i = pairs.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], last)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], last)
    return [ranks[p] for p in parts]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap, so that the time stays near-linear."""
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size))  # of the part that starts here
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)

    def offer(start: int) -> None:
        if start >= 0 and end[start] < size:
            stop = end[end[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if middle in (0, size) or end[middle] != stop:
            continue  # one of the two has been joined to another since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        offer(start)
        offer(before[start])
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def encode(documents: DataFrame, ranks: dict[bytes, int], split: str = SPLIT,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the token ids of every row as array<int> ``ids``.

    Each match of ``split`` is encoded by itself.  A NULL or empty text has no
    ids.  Repeated rows stay, and other columns are left out.  A task merges
    each distinct word once and then looks it up.
    """
    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(split).findall

        class Units(dict):
            def __missing__(self, unit: str) -> bytes:
                found = [i for word in find(unit) for i in merge_word(word.encode(), ranks)]
                self[unit] = ids = np.array(found, np.int32).tobytes()
                return ids

        known = Units()
        for batch in slices(batches, 1):
            ids, ends = [], [0]
            for text in batch.column(1).to_pylist():
                length = 0
                for piece in pieces(text):
                    if len(known) > REMEMBERED_UNITS:
                        known.clear()
                    ids.append(b"".join(map(known.__getitem__, UNIT.findall(piece))))
                    length += len(ids[-1]) // 4
                ends.append(ends[-1] + length)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=[id_col, "ids"])

    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(to_ids, StructType([rows.schema[0], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the binary column ``decoded``: the bytes of its ids, one after the other.

    NULL and empty arrays give no bytes; an id without a token fails the job.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    at, names = encoded.columns.index(ids_col), [*encoded.columns, "decoded"]

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens, pa.binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = pa.compute.fill_null(batch.column(at), pa.scalar([], batch.column(at).type))
                lengths = pa.compute.list_value_length(ids).to_numpy(zero_copy_only=False)
                ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, table.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.compute.binary_join(lists, b"")], names=names)

    return encoded.mapInArrow(to_bytes, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def document_byte_pairs(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encodes ``documents``, decodes the ids again and returns digests of both."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
