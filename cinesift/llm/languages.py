"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts, from the last three bytes down to none.
A context gives a byte the share that it had there in training, and keeps an
escape share (distinct bytes / (bytes + distinct bytes)) that it hands to the
next shorter context, among the bytes that it has not seen itself.  With the
counts frozen, this gives every byte an exact code length; the language with
the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cinesift.llm.texts import slices
from cinesift.tables import read_table

UNKNOWN = "und"
ORDERS = 4  # contexts of 0 to 3 bytes
PIECE = 1 << 20  # characters of a text that are in work at once
# Lower-case letters and bytes above ASCII stay; everything else is a blank.
_BYTES = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256)], np.int64)
_BLANKS = np.full(3, 32, np.int64)


def _runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte of the texts with the three before it, as one number.

    Texts are in lower case, with one blank for each run of other signs, and
    three blanks come before them.  They come in groups of about ``PIECE``
    bytes: the numbers of the texts, the place where each begins, and the runs.
    """
    owners, parts, size = [], [], 0
    for k, text in enumerate(texts):
        before = _BLANKS
        for at in range(0, len(text), PIECE):
            new = _BYTES[np.frombuffer(text[at:at + PIECE].lower().encode(), np.uint8)]
            new = new[(new != 32) | (np.concatenate([before[-1:], new[:-1]]) != 32)]
            data = np.concatenate([before, new])
            before = data[-3:]
            if len(new):
                owners.append(k)
                parts.append(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | new)
                size += len(new)
            if size >= PIECE:
                yield np.array(owners), np.cumsum([0, *map(len, parts[:-1])]), np.concatenate(parts)
                owners, parts, size = [], [], 0
    if parts:
        yield np.array(owners), np.cumsum([0, *map(len, parts[:-1])]), np.concatenate(parts)


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths of what each language has seen, and nothing else.

    ``seen`` and ``escapes`` have a pair of arrays for each length of context: sorted
    keys (run or context, then language) and bits.
    """

    languages: list[str]
    seen: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    def _entries(self, table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``wanted``, language, bits) of all entries of the wanted runs or contexts."""
        keys, bits = table
        n = len(self.languages)
        first = np.searchsorted(keys, wanted * n)
        times = np.searchsorted(keys, wanted * n + n) - first
        at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(np.arange(len(wanted)), times), keys[at] % n, bits[at]

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each run after the others."""
        found = np.full((len(runs), len(self.languages)), 8.0)  # before any context, all bytes are alike
        for order in range(ORDERS):
            run = runs & (1 << 8 * (order + 1)) - 1
            row, language, bits = self._entries(self.escapes[order], run >> 8)
            found[row, language] += bits
            row, language, bits = self._entries(self.seen[order], run)
            found[row, language] = bits
        return found

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text."""
        lengths = np.zeros((len(texts), len(self.languages)))
        for owners, starts, runs in _runs(texts):
            distinct, at = np.unique(runs, return_inverse=True)
            for language, bits in enumerate(self.bits(distinct).T):
                np.add.at(lengths[:, language], owners, np.add.reduceat(np.ascontiguousarray(bits)[at], starts))
        return lengths


def _counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language number, run and frequency of all runs in (language, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            languages = batch.column(0).to_numpy()
            for owners, starts, runs in _runs(batch.column(1).to_pylist()):
                of = np.repeat(languages[owners].astype(np.int64), np.diff(starts, append=len(runs)))
                found, times = np.unique(of << 32 | runs, return_counts=True)
                yield pa.RecordBatch.from_pydict({"run": found, "n": times.astype(np.int64)})

    total = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    run = total["run"].to_numpy()
    return run >> 32, run & (1 << 32) - 1, total["n"].to_numpy()


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample_per_language: int = 1500) -> ContextTrees | None:
    """Context trees from about ``sample_per_language`` texts of each language.

    The sample is drawn by a hash of the id, so a rerun draws the same texts; all that it holds
    counts.  Rows without a letter, language or id teach nothing; without any other row the result is None.
    """
    known = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
             .where(F.col("id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / sizes[lang]))])
    number = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    return context_trees(languages, *_counts(known.where(drawn).select(F.element_at(number, F.col("lang")).alias("lang"), "text")))


def context_trees(languages: list[str], language: np.ndarray, run: np.ndarray, times: np.ndarray) -> ContextTrees:
    """Code lengths from how often each language has each run of four bytes."""
    n, seen, escapes = len(languages), [], []
    keys, share = np.zeros(0, np.int64), np.zeros(0)
    for order in range(ORDERS):
        shorter, shorter_share = keys, share
        keys, at = np.unique((run & (1 << 8 * (order + 1)) - 1) * n + language, return_inverse=True)
        count = np.bincount(at, times)
        contexts, at = np.unique((keys // n >> 8) * n + keys % n, return_inverse=True)
        distinct, total = np.bincount(at), np.bincount(at, count)
        share = count / (total + distinct)[at]
        # What is seen after a context is seen after the shorter one too; its share there is not needed again.
        if order:
            below = shorter_share[np.searchsorted(shorter, (keys // n & (1 << 8 * order) - 1) * n + keys % n)]
        else:
            below = np.full(len(keys), 1 / 256)
        # Some bytes, such as capitals, never occur, so a part is always left.
        left = 1 - np.bincount(at, below)
        seen.append((keys, -np.log2(share)))
        escapes.append((contexts, -np.log2(distinct / (total + distinct) / left)))
    return ContextTrees(languages, seen, escapes)


def predict(documents: DataFrame, trees: ContextTrees | None, keep: list[str],
            text_col: str = "text") -> DataFrame:
    """The columns ``keep``, lang_pred and score for every row, from the text alone.

    ``score`` is the probability of the language if all were equally likely
    before.  A text that is NULL or has no letter, and every text when there
    are no trees, gets ``und`` and 0.  Equal codes go to the first language by name.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(*keep, F.when(letters, F.col(text_col)).alias("_letters"))
    if trees is None:
        return rows.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(vars(trees).values()))
    at = len(keep)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContextTrees(*shared.value)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, at, 1 << 20):
            texts = batch.column(at).to_pylist()
            bits = model.code_lengths([t or "" for t in texts])
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            none = np.array([t is None for t in texts])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(names[np.where(none, -1, best)], pa.string()), pa.array(np.where(none, 0, score))],
                names=[*keep, "lang_pred", "score"])

    return rows.mapInArrow(choose, StructType([*rows.schema[:at], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def _held_out(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by id, teaches nothing."""
    documents = read_table(spark, tables_dir, "documents")
    trees = fit(documents.where(~_held_out()))
    marked = documents.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "text")
    return predict(marked, trees, ["doc_id", "held_out"])
