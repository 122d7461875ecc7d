"""Removes every passage of 200 bytes or more that occurs elsewhere too.

Equal passages have the same smallest hash among their 40-byte runs.  So the
starts of all 200-byte windows are dealt by that hash: consecutive windows with
the same one form a segment, and windows can only be equal if their segments'
hashes are.  Most segments are alone with their hash.  Of the others, equal
segments repeat as a whole; those that differ are laid side by side in a suffix
array, where equal windows are neighbours.

The suffix array is built in two stages: only suffixes smaller than their
successors are sorted; scans over the buckets of first bytes then put the
others in order.  Both need no more than the first 200 bytes to be right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.components import stored
from cinesift.llm.texts import slices
from cinesift.tables import read_table

MOST_WINDOWS = 20_000  # in a batch
GRAM = 40  # long enough that unrelated texts rarely share one
SEGMENT = "hash long, same long, id {id}, version int, start int, windows int, twice boolean"


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number, in text order; zeros follow the end."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)).astype(np.uint64)


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, start, number of windows, hash, whether the hash's run occurs twice) of all segments."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    total, span = int(sizes.sum()), length - GRAM + 1
    if total < length:
        return (np.zeros(0, np.int64),) * 5
    words = _words(b"".join(texts) + bytes(GRAM))
    grams = np.zeros(total, np.uint64)
    for back in range(0, GRAM, 8):
        grams = (grams ^ words[back:total + back]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    least, width = grams, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = np.arange(len(least)) + length <= ends[owner]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new), len(least))
    stops = np.minimum(stops[np.searchsorted(stops, starts, "right")], ends[owner[starts]] - length + 1)
    twice = np.zeros(len(starts), bool)
    view = np.lib.stride_tricks.sliding_window_view(grams, span)
    for k in range(0, len(starts), 4096):
        first = starts[k:k + 4096] + view[starts[k:k + 4096]].argmin(1)
        last = stops[k:k + 4096] + span - 2 - view[stops[k:k + 4096] - 1][:, ::-1].argmin(1)
        twice[k:k + 4096] = first != last
    return owner[starts], starts - (ends - sizes)[owner[starts]], stops - starts, least[starts], twice


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """All positions of ``data`` by the text that begins there, ordered by ``depth`` bytes at least."""
    data += bytes(1)  # zeros follow the end, so the order there is that of the padded text
    text, size = np.frombuffer(data, np.uint8), len(data)
    words = _words(data + bytes(depth + 8))
    # A suffix is smaller than its successor if the next different byte is larger; the last one counts as smaller.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    after = change[np.searchsorted(change, np.arange(size))]
    smaller = (after == size - 1) | (text[np.minimum(after + 1, size - 1)] > text)
    # First stage: sort the smaller ones, eight bytes at a time, among those still equal.
    own = np.flatnonzero(smaller)
    own = own[np.argsort(words[own], kind="stable")]
    group = np.cumsum(np.append(0, words[own[1:]] != words[own[:-1]])) if len(own) else own
    for back in range(8, depth, 8):
        equal = np.zeros(len(own) + 1, bool)
        equal[1:-1] = group[1:] == group[:-1]
        tied = np.flatnonzero(equal[1:] | equal[:-1])
        if not len(tied):
            break
        key = words[own[tied] + back]
        order = np.lexsort((key, group[tied]))
        own[tied], key = own[tied][order], key[order]
        split = np.zeros(len(own), np.int64)
        split[tied[1:]] = (key[1:] != key[:-1]) & (group[tied[1:]] == group[tied[:-1]])
        group = np.cumsum(split) + group
    # Second stage: a larger suffix follows from its successor; buckets of lower first bytes are complete before.
    borders = np.searchsorted(text[own], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        near = np.concatenate(bucket) if bucket else own[:0]
        while len(near):  # those whose successor is in this bucket too
            before = near[near > 0] - 1
            near = before[(text[before] == byte) & ~smaller[before]]
            bucket.append(near)
        done = np.concatenate([*bucket, own[borders[byte]:borders[byte + 1]]])
        if len(done):
            order.append(done)
            before = done[done > 0] - 1
            before = before[(text[before] > byte) & ~smaller[before]]
            before = before[np.argsort(text[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(text[before])) + 1
            for part in np.split(before, cuts):
                if len(part):
                    waiting[text[part[0]]].append(part)
    order = np.concatenate(order)
    return order[order < size - 1]


def repeated_windows(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows at ``starts`` equal another of them."""
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_order(data, length)
    order = order[wanted[order]]
    words, same = _words(data + bytes(8)), np.arange(len(order) - 1)
    for back in [*range(0, length - 7, 8), max(0, length - 8)]:  # common prefixes of neighbours
        same = same[words[order[same] + back] == words[order[same + 1] + back]]
    found = np.zeros(len(data), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found[starts]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _segments(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 2 << 20):
            data = [t.encode() for t in batch.column(2).to_pylist()]
            text, start, windows, code, twice = segments(data, length)
            same = [xxhash.xxh3_64_intdigest(data[t][s:e]) for t, s, e in
                    zip(text.tolist(), start.tolist(), (start + windows + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.astype(np.uint64).view(np.int64)), pa.array(np.array(same, np.uint64).view(np.int64)),
                 batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(twice.astype(bool))],
                names=["hash", "same", "id", "version", "start", "windows", "twice"])

    return texts.mapInArrow(cut, SEGMENT.format(id=texts.schema["id"].dataType.simpleString()))


def _with_text(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The segments in ``wanted`` with their bytes."""
    asked = wanted.groupBy("id", "version").agg(F.collect_list(F.struct("hash", "start", "windows", "alone", "wide")).alias("asked"))
    near = asked.select(F.col("id").alias("i"), F.col("version").alias("v"), "asked")
    rows = texts.join(near, F.col("id").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 1 << 20):
            data = [t.encode() for t in batch.column(2).to_pylist()]
            asked = batch.column(3)
            at = np.repeat(np.arange(len(data)), pa.compute.list_value_length(asked).to_numpy())
            parts = asked.flatten()
            hashes, starts, windows, alone, wide = parts.flatten()
            cut = [data[k][s:s + n + length - 1] for k, s, n in zip(at.tolist(), starts.to_pylist(), windows.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [hashes, batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), starts, windows, alone, wide,
                 pa.array(cut, pa.binary())], names=["hash", "id", "version", "start", "windows", "alone", "wide", "bytes"])

    kind = texts.schema["id"].dataType.simpleString()
    return rows.select("id", "version", "text", "asked").mapInArrow(
        cut, f"hash long, id {kind}, version int, start int, windows int, alone boolean, wide boolean, bytes binary")


def _compare(parts: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (id, version, start, stop) of segments with equal hashes, found in suffix arrays."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def solve() -> pa.RecordBatch:
            base = np.cumsum([0, *(len(r["bytes"]) for r in held)])
            starts = np.concatenate([np.arange(b, b + r["windows"]) for b, r in zip(base, held)])
            flags = repeated_windows(b"".join(r["bytes"] for r in held), starts, length)
            cuts = np.cumsum([r["windows"] for r in held])[:-1]
            found = [(r["id"], r["version"], r["start"] + a, r["start"] + b + length - 1)
                     for r, own in zip(held, np.split(flags, cuts)) if r["alone"] for a, b in _runs(own)]
            columns = list(zip(*found)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "version", "start", "stop"])

        types = None
        for batch in batches:
            types = types or [batch.schema.field("id").type, pa.int32(), pa.int32(), pa.int32()]
            for row in (r for start in range(0, batch.num_rows, 1000) for r in batch.slice(start, 1000).to_pylist()):
                if size > 1 << 20 and row["hash"] != held[-1]["hash"]:
                    yield solve()
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield solve()

    kind = parts.schema["id"].dataType.simpleString()
    return (parts.where("not wide").repartition("hash").sortWithinPartitions("hash")
            .mapInArrow(search, f"id {kind}, version int, start int, stop int"))


def _compare_wide(parts: DataFrame, length: int) -> DataFrame:
    """The same for hashes with too many segments or bytes for one task: windows are counted by digest, wherever they are."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at, 1 << 20):
            types = [batch.schema.field("id").type, pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
            found: list[tuple] = []
            for r in batch.to_pylist():
                for first in range(0, r["windows"], MOST_WINDOWS):
                    found += [(r["id"], r["version"], r["start"] + k, r["alone"], xxhash.xxh3_128_digest(r["bytes"][k:k + length]))
                              for k in range(first, min(first + MOST_WINDOWS, r["windows"]))]
                    if len(found) >= MOST_WINDOWS:
                        yield record(found, types)
                        found = []
            if found:
                yield record(found, types)

    def record(found: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                          names=["id", "version", "start", "alone", "window"])

    at = parts.columns.index("bytes")
    kind = parts.schema["id"].dataType.simpleString()
    windows = parts.where("wide").mapInArrow(spell, f"id {kind}, version int, start int, alone boolean, window binary")
    several = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.where("alone").join(several, "window").select("id", "version", "start", (F.col("start") + length).alias("stop"))


def repeated_stretches(texts: DataFrame, length: int, most_segments: int = 20_000, most_bytes: int = 8 << 20) -> DataFrame:
    """(id, version, start, stop) of repeated bytes in ``texts`` (id, version, text); stretches may overlap.

    Different segments of one hash share a suffix array up to ``most_segments`` and ``most_bytes``.
    """
    cut = _segments(texts, length)
    shared = cut.groupBy("hash").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n")).where("n > 1").select("hash")
    known = stored(cut.join(shared, "hash"), "segments")
    by_text = known.groupBy("hash", "same").agg(F.count("*").alias("times"), F.max("twice").alias("twice"),
                                                F.min(F.struct("id", "version", "start", "windows")).alias("one"))
    whole = (known.join(by_text.where("times > 1").select("hash", "same"), ["hash", "same"])
             .select("id", "version", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")))
    sizes = by_text.groupBy("hash").agg(F.count("*").alias("texts"), F.min("times").alias("fewest"),
                                        F.sum(F.col("one.windows") + length - 1).alias("bytes"))
    unsure = (by_text.join(sizes, "hash").where("fewest = 1 and (texts > 1 or twice)")
              .select("hash", "one.*", (F.col("times") == 1).alias("alone"),
                      ((F.col("texts") > most_segments) | (F.col("bytes") > most_bytes)).alias("wide")))
    parts = stored(_with_text(texts, unsure, length), "segments")
    return whole.unionAll(_compare(parts, length)).unionAll(_compare_wide(parts, length))


def _joined(parts: list[bytes]) -> str:
    """What is left as text: without characters that a cut has split, and with a blank where it would join two words."""
    found: list[str] = []
    for part in (p.decode(errors="ignore") for p in parts):
        if part:
            if found and not found[-1][-1].isspace() and not part[0].isspace():
                found.append(" ")
            found.append(part)
    return "".join(found)


def without_repeats(documents: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                    keep: list[str] | None = None, most_segments: int = 20_000, as_text: bool = False) -> DataFrame:
    """Every row with its remaining bytes.

    A byte goes if a string of ``length`` bytes covers it that also starts
    anywhere else, in the same text or another; each is judged on the input.
    Columns: ``keep`` (only ``id_col`` if not given), n_bytes before,
    n_removed, n_spans (removed stretches) and ``remaining`` (binary, since a
    cut may fall inside a character; with ``as_text`` a string without such
    characters, and with a blank between words that a cut would join).  NULL texts count as empty.  Repeated
    rows are copies of each other, so long ones lose everything.
    """
    keep = keep or [id_col]
    rows = documents.select(F.struct(*keep).alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.hash("text"))
    texts = rows.select("id", "version", "text")
    gone = (repeated_stretches(texts, length, most_segments).groupBy(F.col("id").alias("i"), F.col("version").alias("v"))
            .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("gone")))
    both = rows.join(gone, F.col("id").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")), "left").select("row", "text", "gone")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2)):
                data, at, spans, left = text.encode(), 0, 0, []
                if gone.is_valid:
                    starts, stops = (c.to_numpy() for c in gone.values.flatten())
                    for start, stop in zip(starts.tolist(), stops.tolist()):
                        if start > at or not spans:
                            left.append(data[at:start])
                            spans += 1
                        at = max(at, stop)
                left.append(data[at:])
                found.append((len(data), len(data) - sum(map(len, left)), spans, _joined(left) if as_text else b"".join(left)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 3 + [pa.string() if as_text else pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["row", "n_bytes", "n_removed", "n_spans", "remaining"])

    kind = both.schema["row"].dataType.simpleString()
    cleaned = both.mapInArrow(remove, f"row {kind}, n_bytes long, n_removed long, n_spans long, remaining {'string' if as_text else 'binary'}")
    return cleaned.select("row.*", "n_bytes", "n_removed", "n_spans", "remaining")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 200 bytes leave of every document."""
    cleaned = without_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
