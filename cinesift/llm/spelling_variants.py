"""Groups words that differ by one letter, and names the usual spelling of each.

Of two words that differ by one inserted, deleted or replaced letter, either the
first or the second half is equal.  So words are dealt twice, by their first and
by their last letters, into parts of bounded size.  A task indexes the words of
its part, each between two marks, in a bidirectional FM-index.  Every word of the part then
matches one half exactly and extends across the other with one error.  A
match that reaches both marks is an interval of one suffix, whose rank is that of the
word it stands for.

Words are runs of letters (A to Z and those of Latin-1, U+00C0 to U+00FF); only A to Z are lower-cased.
NULL and empty texts have none; repeated rows count again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.llm.components import stored

LEAST_LETTERS, LEAST_TIMES, RATIO = 6, 5, 5
WORDS_IN_PART, WORDS_IN_MEMORY = 20_000, 200_000
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def count_words(documents: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_times: int = LEAST_TIMES) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def taken() -> pa.RecordBatch:
            long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= least_letters}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) > WORDS_IN_MEMORY:
                    yield taken()
        yield taken()

    counted = documents.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


class _Ranks:
    """How many of the first signs of a sequence are smaller than a given one."""

    def __init__(self, signs: np.ndarray, kinds: int):
        padded = np.append(signs, np.full(64 - len(signs) % 64, kinds, signs.dtype))
        self.bits = np.stack([np.packbits(padded < c, bitorder="little").view(np.uint64) for c in range(kinds + 1)])
        self.before = np.cumsum(np.bitwise_count(self.bits), axis=1, dtype=np.int64) - np.bitwise_count(self.bits)

    def smaller(self, sign: np.ndarray, end: np.ndarray) -> np.ndarray:
        block, rest = end >> 6, (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[sign, block] + np.bitwise_count(self.bits[sign, block] & rest)


def _rotations(signs: np.ndarray) -> np.ndarray:
    """Starts of the rotations of a sequence in order, by doubling the sorted length."""
    rank, length = signs.astype(np.int64), 1
    while True:
        keys = rank * len(signs) + np.roll(rank, -length)
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        rank[order] = new
        if new[-1] == len(signs) - 1:
            return order
        length *= 2


class WordIndex:
    """A bidirectional FM-index of different words, sorted, with 0 as the mark between them."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("latin-1"), np.uint8)
        self.letters = np.unique(text)
        text = np.searchsorted(self.letters, text)
        self.kinds = len(self.letters)
        self.starts = np.searchsorted(np.sort(text), np.arange(self.kinds))
        self.size = len(text)
        # Growing a match to the left needs the signs before the sorted suffixes; to the right, those of the text read backwards.
        self.left, self.right = (_Ranks(way[_rotations(way) - 1], self.kinds) for way in (text, text[::-1].copy()))

    def _narrow(self, ranks: _Ranks, at: np.ndarray, other: np.ndarray, size: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, ...]:
        """The intervals of matches grown by a sign: in the index of that way, in the other one, and their size."""
        low, high = ranks.smaller(sign, at), ranks.smaller(sign, at + size)
        low_next, high_next = ranks.smaller(sign + 1, at), ranks.smaller(sign + 1, at + size)
        return self.starts[sign] + low_next - low, other + high - low, high_next - high - low_next + low

    def one_error(self, words: list[str], rightwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words``, rank of an indexed word) of all pairs that differ by one letter in one half.

        That is the second half when matching ``rightwards``, and the first one otherwise.
        """
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ranks, lengths = self.right if rightwards else self.left, np.fromiter(map(len, words), np.int64, len(words))
        signs = np.zeros((len(words), lengths.max() + 3), np.int64)
        raw = np.frombuffer("".join(w if rightwards else w[::-1] for w in words).encode("latin-1"), np.uint8)
        known = np.minimum(np.searchsorted(self.letters, raw), self.kinds - 1)
        known = np.where(self.letters[known] == raw, known, -1)  # no indexed word has the letter
        row = np.repeat(np.arange(len(words)), lengths)
        signs[row, 1 + np.arange(len(raw)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = known
        exact = 1 + (lengths // 2 if rightwards else lengths - lengths // 2)

        def grow(state: tuple[np.ndarray, ...], sign: np.ndarray) -> tuple[np.ndarray, ...]:
            word, *interval = (part[sign >= 0] for part in state)
            grown = (word, *self._narrow(ranks, *interval, sign[sign >= 0]))
            return tuple(part[grown[3] > 0] for part in grown)

        def join(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            return tuple(map(np.concatenate, zip(*states)))

        none = (np.empty(0, np.int64),) * 4
        right, wrong, found = (np.arange(len(words)), *np.zeros((2, len(words)), np.int64), np.full(len(words), self.size)), none, []
        for at in range(signs.shape[1]):
            done = at == lengths[wrong[0]] + 2
            found.append(tuple(part[done] for part in wrong))
            wrong = tuple(part[~done] for part in wrong)
            right = tuple(part[at < lengths[right[0]] + 2] for part in right)
            free = tuple(part[at >= exact[right[0]]] for part in right)
            letter = np.tile(np.arange(1, self.kinds), len(free[0]))
            spread = tuple(np.repeat(part, self.kinds - 1) for part in free)
            grown = (spread[0], *self._narrow(ranks, *spread[1:], letter))
            some = grown[3] > 0
            grown, letter = tuple(part[some] for part in grown), letter[some]
            wanted, inside = signs[grown[0], at], at <= lengths[grown[0]]
            replaced = tuple(part[inside & (letter != wanted)] for part in grown)
            left_out = tuple(part[at <= lengths[free[0]]] for part in free)
            wrong = join(wrong, grown)  # a letter more, then the word goes on
            wrong = join(grow(wrong, signs[wrong[0], at]), replaced, left_out)
            right = grow(right, signs[right[0], at])
        word, at, other, _ = join(*found)
        pairs = np.unique(np.stack([word, (other if rightwards else at) - 1]), axis=1)  # rank 0 is the end of the text
        return pairs[0], pairs[1]


def _near_in_part(part: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words in a part of the vocabulary, by the half that ``rightwards`` names."""
    rightwards = bool(part["rightwards"].iloc[0])
    held = part[part["indexed"]].sort_values("word", key=lambda words: words.str.encode("latin-1"))
    asked, known, times = part["word"].tolist(), held["word"].tolist(), held["n"].tolist()
    query, rank = WordIndex(known).one_error(asked, rightwards) if known else ([], [])
    found = [(asked[q], known[r], times[r]) for q, r in zip(query, rank)]
    if not rightwards:  # pairs with equal first halves are found rightwards
        found = [f for f in found if not f[1].startswith(f[0][:len(f[0]) // 2])]
    word, near, near_n = zip(*found) if found else ((), (), ())
    return pd.DataFrame({"word": np.array(word, object), "near": np.array(near, object), "near_n": np.array(near_n, np.int64)})


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS, words_in_part: int = WORDS_IN_PART) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words that differ by one letter, each in both orders.

    ``words`` has different words of ``least_letters`` or more in ``word`` and their counts in ``n``.  Words with the same
    first or last letters that are too many for a part are indexed in several ones and sought in all of them.
    """
    half = least_letters // 2
    sides = F.array(F.struct(F.lit(True).alias("rightwards"), F.substring("word", 1, half).alias("key")),
                    F.struct(F.lit(False).alias("rightwards"), F.substring("word", -half, half).alias("key")))
    dealt = words.select("word", "n", F.inline(sides))
    split = dealt.groupBy("rightwards", "key").agg(F.ceil(F.count("*") / words_in_part).cast("int").alias("splits"))
    parts = 1 + words.count() // words_in_part
    placed = (dealt.join(split, ["rightwards", "key"])
              .select("rightwards", "key", "word", "n", "splits", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"))
              .select("rightwards", F.pmod(F.xxhash64("key", "split"), F.lit(parts)).alias("part"), "word", "n",
                      (F.pmod(F.xxhash64("word"), "splits") == F.col("split")).alias("indexed")))
    merged = placed.groupBy("rightwards", "part", "word", "n").agg(F.max("indexed").alias("indexed"))
    return merged.groupBy("rightwards", "part").applyInPandas(_near_in_part, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = RATIO, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """For each row of ``words`` (``word``, ``n``) its usual spelling.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them (of
    equal ones the first in code-point order) if it is ``ratio`` times as frequent as the
    word, and ``form_n`` its count; else both are NULL.  ``root`` is where forms lead in the end.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, least_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("top"))
    usual = -F.col("top.less") >= ratio * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("top.near")).alias("form"), F.when(usual, -F.col("top.less")).alias("form_n")), "forms")
    # Counts grow with each step, so a chain is short; every round doubles the steps taken.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(beyond, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
