"""Near words and usual spellings against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from cinesift.llm.spelling_variants import count_words, near_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    """Made-up words over few letters, so that many are near each other, and chains of ever more frequent ones."""
    draw = random.Random(8)
    some = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(250)} | {"zzzzzz", "aaaaaa", "aaaaaaa"}
    chain = {"c" * (6 + i): 5 * 6 ** i for i in range(7)}
    return {w: draw.choice((5, 5, 6, 30, 200)) for w in sorted(some)} | chain


@pytest.mark.parametrize("words_in_part", [20_000, 40, 5])
def test_near_words_equal_all_pairs(spark, words, words_in_part):
    found = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), words_in_part=words_in_part).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, words[b]) for a in words for b in words if one_apart(a, b))


def test_usual_spellings(spark, words):
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    found = {r.word: r for r in spelling_variants(table).collect()}
    assert set(found) == set(words)
    forms = {}
    for word, n in words.items():
        near = sorted((-words[o], o) for o in words if one_apart(word, o))
        forms[word] = near[0][1] if near and -near[0][0] >= 5 * n else None
        r = found[word]
        assert (r.n, r.n_near, r.form, r.form_n) == (n, len(near), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert found["cccccc"].root == "c" * 12


def test_counts_and_empty_tables(spark):
    texts = [("Straße, ÜBER-all straße",), (None,), ("",), ("straßE 日本straße\x85x",)]  # made up
    counted = count_words(spark.createDataFrame(texts, "text string"), least_times=1)
    assert sorted(map(tuple, counted.collect())) == [("straße", 4)]
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(none).count() == 0 and near_words(none).count() == 0
