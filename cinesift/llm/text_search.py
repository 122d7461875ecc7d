"""Ranked search for words, exact, over signatures of documents (BM25 in whole numbers).

The index holds documents in blocks.  A block has one bitmap over its documents
for each bit of their Bloom signatures, so a term's documents are the common
bits of two bitmaps, and a few more.  A term also sets bits for every doubling
of its count in a document.  For a query, the bitmaps of its terms, each times
what the term can add at that count, sum to a bound that no document's score exceeds.
Documents whose bound is below the k-th score found so far are left out; all
others are scored from their exact term counts, kept in the block as well.

Terms are runs of letters, digits and all signs beyond ASCII; A to Z equal a to z.
Documents and queries without a term, NULL texts among them, match nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.components import stored
from cinesift.llm.texts import slices
from cinesift.tables import read_table

BITS_PER_TERM = 8
MOST_DOCS, MOST_CELLS = 1024, 1 << 24  # documents of a block; its bits times documents
NO_ID = -(1 << 63)
INDEX = ("ids binary, lengths binary, width int, levels int, bitmaps binary, starts binary, postings binary, counts binary, "
         "n_docs long, n_terms long, terms array<string>, term_docs array<int>")

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.array([0x9E3779B97F4A7C15 + 0xD1B54A32D192ED04 * k | 1 for k in range(128)], dtype=object) % (1 << 64)
_MIX = _MIX.astype(np.uint64)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in their order, in UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def _places(hashes: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each term at a level of its count, in a signature of ``width`` bits, a power of two."""
    shift = np.uint64(65 - width.bit_length())
    return hashes * _MIX[2 * level] >> shift, hashes * _MIX[2 * level + 1] >> shift


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _block(docs: list[tuple[int, int, np.ndarray, np.ndarray]], terms: list[bytes], width: int) -> tuple:
    """One row of the index from (id, number of terms, places in ``terms``, counts) of its documents."""
    starts, counts = np.cumsum([0] + [len(d[2]) for d in docs], dtype=np.int32), np.concatenate([d[3] for d in docs])
    own, postings = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True)
    doc = np.repeat(np.arange(len(docs)), np.diff(starts))
    order = np.argsort(doc * len(own) + postings)
    postings, counts = postings[order].astype(np.int32), counts[order]
    own = [terms[i] for i in own]
    hashes, levels = _hashes(own), int(counts.max()).bit_length()
    cells = np.zeros((width, -(-len(docs) // 8) * 8), bool)
    for level in range(levels):
        often = counts >= 1 << level
        for places in _places(hashes, level, width):
            cells[places[postings[often]], doc[often]] = True
    return (np.array([d[0] for d in docs], np.int64).tobytes(), np.array([d[1] for d in docs], np.int64).tobytes(), width, levels,
            np.packbits(cells, axis=1).tobytes(), starts.tobytes(), postings.tobytes(), counts.tobytes(),
            len(docs), sum(d[1] for d in docs), [t.decode() for t in own], np.bincount(postings).tolist())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents of like size share a block, so that the signatures of short ones can be short."""
    for batch in slices(batches, 1, 16 << 20):
        docs, number = [], {}
        for i, text in zip(batch.column(0), batch.column(1)):
            found, i = Counter(terms_of(text.as_py())), i.as_py()
            if found:
                places = np.fromiter((number.setdefault(term, len(number)) for term in found), np.int32, len(found))
                docs.append((NO_ID if i is None else i, found.total(), places, np.fromiter(found.values(), np.int32, len(found))))
        terms, width_of = list(number), lambda doc: 1 << (BITS_PER_TERM * len(doc[2]) - 1).bit_length()
        for width, alike in groupby(sorted(docs, key=width_of, reverse=True), width_of):
            while some := list(islice(alike, max(1, min(MOST_DOCS, MOST_CELLS // width)))):
                yield _block(some, terms, width)


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents that have a term, written to a new shared folder."""
    schema = pa.schema([(n, {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "array<string>": pa.list_(pa.string()),
                             "array<int>": pa.list_(pa.int32())}[t]) for n, t in (c.split() for c in INDEX.split(", "))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    chosen = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return stored(chosen.mapInArrow(index, INDEX), "search-index")


def _most(count: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a score for a number of occurrences."""
    return 1_000_000_000 * count // (1000 * count + 20 * m)


class _Best:
    """The k best documents of a query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one isn't among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search(rows: Iterator[dict], terms: list[bytes], queries: list[tuple[np.ndarray, np.ndarray]],
            n_docs: int, n_terms: int, k: int) -> list[_Best]:
    """The best documents in some blocks for queries of (places in ``terms``, weights)."""
    best, hashes = [_Best(k) for _ in queries], _hashes(terms)
    for row in rows:
        read = lambda name, kind: np.frombuffer(row[name], kind)
        ids, lengths, starts = read("ids", np.int64), read("lengths", np.int64), read("starts", np.int32)
        m = 50 + 50 * lengths * n_docs // n_terms
        bitmaps = read("bitmaps", np.uint8).reshape(row["width"], -1)
        held, gains, before, there = [], [], 0, None
        for level in range(row["levels"]):
            one, two = _places(hashes, level, row["width"])
            common = bitmaps[one] & bitmaps[two]
            there = common if there is None else there & common
            after = _most(np.minimum((2 << level) - 1, lengths), m)
            held.append(np.unpackbits(there, axis=1, count=len(ids)))
            gains.append(after - before)
            before = after
            if not there.any():
                break
        number = {term: i for i, term in enumerate(row["terms"])}
        known = np.array([number.get(term.decode(), -1) for term in terms], np.int64)
        doc = np.repeat(np.arange(len(ids)), np.diff(starts))
        keys, counts = doc * len(number) + read("postings", np.int32), read("counts", np.int32)

        def score(docs: np.ndarray, local: np.ndarray, weights: np.ndarray) -> np.ndarray:
            wanted = docs[:, None] * len(number) + local
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return (_most(np.where(keys[at] == wanted, counts[at], 0).astype(np.int64), m[docs][:, None]) * weights).sum(axis=1)

        for (places, weights), top in zip(queries, best):
            bound = sum(gain * (weights.astype(float) @ bits[places]) for gain, bits in zip(gains, held))
            open_docs = np.flatnonzero(bound >= top.least)
            open_docs = open_docs[np.argsort(-bound[open_docs], kind="stable")]
            local, inside = known[places], known[places] >= 0
            while len(open_docs):
                now, open_docs = open_docs[:k], open_docs[k:]
                top.add(score(now, local[inside], weights[inside]), ids[now])
                open_docs = open_docs[bound[open_docs] >= top.least]
    return best


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text",
           most_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: its id, ``rank``, ``doc_id`` and ``score``.

    All documents with a score above 0 if there are fewer; equal scores by
    ascending id, a missing one first.  Queries go through the index together
    in blocks of about ``most_bytes`` of text, so neither the driver nor a task
    holds more of them.  Repeated queries each get their ranks.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    id_type = queries.schema[id_col].dataType.simpleString()
    found, block, size = [], [], 0

    def finish() -> None:
        if block and n_docs:
            found.append(_search_block(spark, index, list(block), k, n_docs, n_terms, id_type, id_col, len(found)))
        block.clear()

    for row in queries.select(id_col, text_col).toLocalIterator():
        block.append((row[0], sorted(set(terms_of(row[1])))))
        size += len(row[1] or "")
        if size >= most_bytes:
            finish()
            size = 0
    finish()
    columns = f"{id_col} {id_type}, rank int, doc_id long, score long"
    if not found:
        return spark.createDataFrame([], columns)
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionAll(more)
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc("order"))
    return (everything.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select(id_col, F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def _search_block(spark: SparkSession, index: DataFrame, block: list[tuple], k: int, n_docs: int, n_terms: int,
                  id_type: str, id_col: str, number: int) -> DataFrame:
    terms = sorted({t for _, own in block for t in own})
    asked = spark.createDataFrame([(t.decode(),) for t in terms], "term string")
    held = index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("term_docs").alias("docs"))))
    in_docs = {r.term.encode(): r.docs for r in held.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
    place = {t: i for i, t in enumerate(terms)}
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in in_docs.items()}
    known = [[t for t in own if t in weight] for _, own in block]
    plans = [(np.array([place[t] for t in own], np.int64), np.array([weight[t] for t in own], np.int64)) for own in known]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for query, top in enumerate(_search(rows, terms, plans, n_docs, n_terms, k)):
            if len(top.ids):
                yield pa.RecordBatch.from_pydict({"query": pa.array([query] * len(top.ids), pa.int32()), "order": top.ids, "score": top.scores})

    ids = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query int, {id_col} {id_type}")
    fields = ["ids", "lengths", "width", "levels", "bitmaps", "starts", "postings", "counts", "terms"]
    return (index.select(*fields).mapInArrow(best, "query int, order long, score long").join(F.broadcast(ids), "query")
            .select(F.lit(number).alias("block"), "query", id_col, "order", F.nullif("order", F.lit(NO_ID)).alias("doc_id"), "score"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each item of ``benchmark`` best."""
    return search(build_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))
