"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cinesift.llm import text_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def scored(docs, queries, k):
    """(item, rank, document, score) by scoring every document."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held, found = Counter(t for _, c in counts for t in c), []
    for item, text in queries:
        ranked = []
        for i, c in counts:
            m = c and 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall(lower(text))) if t in c)
            ranked += [(-score, -math.inf if i is None else i, i)] if score > 0 else []
        ranked.sort(key=lambda r: r[:2])
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(ranked[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def docs():
    """Made-up documents of very different length, with copies, odd signs, repeated ids and missing values."""
    draw = random.Random(4)
    word = lambda: f"w{int(draw.paretovariate(0.6)) % 3000}"
    texts = [" ".join(word() for _ in range(draw.choice((1, 5, 40, 300)))) for _ in range(300)]
    texts += [texts[2]] * 90 + ["", None, "...", "Été été ÉTÉ w1", "w1 " * 5000, "a" * 70_000, " ".join(f"w{i}" for i in range(3000))]
    return [*enumerate(texts), (None, "w5 w6 w1"), (3, "w5 w6"), (3, "w5 w6")]


@pytest.mark.parametrize("bits", [16, 1])  # with one bit, most signatures claim too much
def test_results_equal_scores_of_all_documents(spark, docs, monkeypatch, bits):
    monkeypatch.setattr(text_search, "BITS_PER_TERM", bits)
    queries = [(1, "w1 w2 W3"), (2, docs[2][1]), (3, "été, w77"), (4, None), (5, "unknown"), (6, "w1"), (6, "w6 w5 w5"), (None, "w9 w10")]
    items = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, score int")
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, query int").repartition(3)
    index = text_search.build_index(table)
    for size in (1 << 20, 1):
        found = text_search.search(index, items, k=20, most_bytes=size)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == scored(docs, queries, 20)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "some words")], nothing.schema)
    assert text_search.search(text_search.build_index(nothing), one).count() == 0
    assert text_search.search(text_search.build_index(one), nothing).count() == 0
