"""Test items that appear in training documents.

The items form an inverted index with BM25 weights, scaled so that a passage
holding a whole item scores 1 for it.  Every passage of every document is a
query; as in block-max WAND, the largest weights in each block of the posting
lists bound what a passage can score there, and only blocks that can reach the
threshold are scored.  What is found counts only if the passage also
repeats word runs of both the question and the answer.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cinesift.llm.texts import slices
from cinesift.tables import read_table

# Lower case, with ASCII punctuation and control characters as blanks.
_SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
MOST_BLOCKS = 64
MOST_WORDS = 1 << 16  # of a text that are weighed at a time


def words(text: str) -> list[bytes]:
    return text.encode().translate(_SIGNS).split()


def _runs(tokens: list[bytes], length: int) -> list[tuple[bytes, ...]]:
    """Every run of ``length`` words; a shorter text is one run."""
    return [tuple(tokens[i:i + length]) for i in range(max(1, len(tokens) - length + 1))] if tokens else []


def _part(tokens: list[bytes], run: int) -> list[tuple[bytes, ...]]:
    """The runs by which a question or answer is known, of ``run`` words or so
    many fewer that one changed word breaks half of them at most; up to four
    words stay one run."""
    return _runs(tokens, min(run, (len(tokens) + 1) // 3) if len(tokens) > 4 else 4)


@dataclass
class ItemIndex:
    """Posting lists of test items, dealt into blocks of neighbouring items."""

    ids: list
    questions: list[list[tuple[bytes, ...]]]
    answers: list[list[tuple[bytes, ...]]]
    window: int  # words of a passage; neighbours overlap by half, so each item lies whole in one
    row: dict[bytes, int]  # word -> row of ``bounds``; row 0 is for words of no item
    bounds: np.ndarray  # the largest weight of each word in each block
    blocks: list[dict[bytes, list[tuple[int, float]]]]  # word -> items of the block and weights

    def passages(self, tokens: list[bytes], least: float) -> Iterator[tuple[int, list[bytes], list[int]]]:
        """First word, words and blocks of every passage whose bound reaches ``least``."""
        half = self.window // 2
        for start in range(0, max(1, len(tokens) - half), MOST_WORDS // half * half):
            part = tokens[start:start + MOST_WORDS // half * half + half]
            rows = np.fromiter((self.row.get(t, 0) for t in part), np.int64, len(part))
            starts = np.arange(0, len(part), half)
            sums = np.add.reduceat(self.bounds[rows], starts, axis=0) if part else np.zeros((0, 1))
            sums[:-1] += sums[1:]
            for k in np.flatnonzero(sums.max(1, initial=0) >= least):
                yield start + k * half, part[k * half:k * half + self.window], np.flatnonzero(sums[k] >= least).tolist()

    def search(self, terms: set[bytes], blocks: list[int], least: float) -> list[tuple[int, float]]:
        """Items of the blocks whose weights over ``terms`` add up to ``least`` or more."""
        terms = [t for t in terms if t in self.row]
        bounds = self.bounds[[self.row[t] for t in terms]].sum(0)  # each word once
        found = []
        for block in blocks:
            if bounds[block] >= least:
                scores: dict[int, float] = defaultdict(float)
                for t in terms:
                    for item, weight in self.blocks[block].get(t, ()):
                        scores[item] += weight
                found += [x for x in scores.items() if x[1] >= least]
        return found


def build_index(items: list[tuple], run: int = 5, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """The index of (id, question, answer) triples; without an answer, the
    first and second half of the question's words take the two roles."""
    ids, halves, tokens = [], [], []
    for item, question, answer in items:
        q, a = words(question or ""), words(answer or "")
        if not a:
            q, a = q[:(len(q) + 1) // 2], q[(len(q) + 1) // 2:]
        if q:
            ids.append(item)
            halves.append((_part(q, run), _part(a, run)))
            tokens.append(q + a)
    spread = Counter(t for x in tokens for t in set(x))
    mean = sum(map(len, tokens)) / max(1, len(tokens))
    size = max(4, math.ceil(len(tokens) / MOST_BLOCKS))
    blocks: list[dict] = [defaultdict(list) for _ in range(0, len(tokens), size)]
    row = {t: k for k, t in enumerate(sorted(spread), 1)}
    bounds = np.zeros((len(row) + 1, max(1, len(blocks))), np.float32)
    for k, x in enumerate(tokens):
        own = {t: math.log(1 + (len(tokens) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (k1 + 1)
               / (n + k1 * (1 - b + b * len(x) / mean)) for t, n in Counter(x).items()}
        total = sum(own.values())
        for t, w in own.items():
            blocks[k // size][t].append((k, w / total))
            bounds[row[t], k // size] = max(bounds[row[t], k // size], w / total)
    return ItemIndex(ids, [q for q, _ in halves], [a for _, a in halves], 2 * max(map(len, tokens), default=1),
                     row, bounds, [dict(x) for x in blocks])


def matches(text: str, index: ItemIndex, least: float, overlap: float) -> list[tuple]:
    """(item, score, share of the question's runs, share of the answer's runs, first word), best passage of each item."""
    least -= 1e-5
    best: dict[int, tuple] = {}
    for start, passage, blocks in index.passages(words(text), least):
        seen: dict[int, set] = {}
        for item, score in index.search(set(passage), blocks, least):
            shares = [_share(part, passage, seen) for part in (index.questions[item], index.answers[item])]
            if min(shares) >= overlap and (item not in best or best[item][1] < score):
                best[item] = (index.ids[item], min(score, 1.0), *shares, int(start))
    return list(best.values())


def _share(part: list[tuple[bytes, ...]], passage: list[bytes], seen: dict[int, set]) -> float:
    """Share of a part's runs that the passage holds, or of its words if it is a single run; ``seen`` keeps the passage's runs."""
    if not part:
        return 1.0
    length = len(part[0])
    if len(part) == 1:
        return max(sum(map(eq, part[0], passage[i:i + length])) for i in range(len(passage))) / length
    if length not in seen:
        seen[length] = set(_runs(passage, length))
    return sum(r in seen[length] for r in part) / len(part)


def _indexes(items: DataFrame, item_id_col: str, question_col: str, answer_col: str | None, items_per_index: int) -> Iterator[ItemIndex]:
    """Indexes of at most about ``items_per_index`` items each, one after the other."""
    asked = items.select(F.col(item_id_col).alias("i"), F.col(question_col).alias("q"),
                         (F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("a"))
    parts = max(1, math.ceil(asked.count() / items_per_index))
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("q", "i"), F.lit(parts)) == part).collect()
        yield build_index([tuple(r) for r in sorted(block, key=str)])


def contaminated(documents: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                 question_col: str = "text", answer_col: str | None = None, items_per_index: int = 2_000) -> DataFrame:
    """One row for each document and test item found in it.

    Columns: ``id_col``, ``item_id_col``, score (share of the item's BM25 weight that one passage
    holds), question_overlap and answer_overlap (shares of runs of five words,
    fewer in short items) and first_word (where the passage begins).
    Documents and items without words match nothing.  Repeated documents give repeated rows,
    repeated items too.  Larger item tables take several indexes and passes.
    """
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    schema = StructType([rows.schema[0], StructField(item_id_col, items.schema[item_id_col].dataType), StructField("score", DoubleType()),
                         StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType()),
                         StructField("first_word", LongType())])
    found = None
    for index in _indexes(items, item_id_col, question_col, answer_col, items_per_index):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1):
                hits = [(k, *m) for k, text in enumerate(batch.column(1).to_pylist()) for m in matches(text, index, least, overlap)]
                if hits:
                    where, *columns = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(where, pa.int64())), *map(pa.array, columns)], names=schema.names)

        one = rows.mapInArrow(search, schema)
        found = one if found is None else found.unionAll(one)
    return found


def without_leaks(documents: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.5, text_col: str = "text",
                  item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                  items_per_index: int = 2_000) -> DataFrame:
    """The rows of ``documents``, with all columns, that hold no test item."""
    at = documents.columns.index(text_col)
    for index in _indexes(items, item_id_col, question_col, answer_col, items_per_index):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, at):
                yield batch.filter(pa.array([not t or not matches(t, index, least, overlap) for t in batch.column(at).to_pylist()], pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that a document of ``documents`` holds."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
