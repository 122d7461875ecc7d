"""Fingerprints against sets of shingles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinesift.llm import fingerprints as fp

# Made-up texts: equal, changed, short, odd and missing ones.
DRAW = random.Random(3)
LONG = " ".join(f"w{DRAW.randrange(900)}" for _ in range(3000))
TEXTS = [LONG, LONG.upper(), LONG[:9000], LONG[3000:], "one two three", "one two four", "one", "", None, " \n ", "é\x1fü x"]


def shingles(text):
    words = (text or "").lower().replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[max(0, i - 4):i + 1]) for i in range(len(words))}


@pytest.fixture(scope="module")
def known(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("_hash", F.lit(1))
    return fp.fingerprints(rows).select("doc_id", "fingerprint", "_hash").cache()


def test_estimates_are_close_to_the_sets(known):
    a, b = known.select(F.col("doc_id").alias("a"), F.col("fingerprint").alias("x")), known.select(F.col("doc_id").alias("b"), F.col("fingerprint").alias("y"))
    x, y = F.col("x"), F.col("y")
    found = a.join(b, F.col("a") <= F.col("b")).select(
        "a", "b", fp.resemblance(x, y).alias("both"), fp.containment(x, y).alias("inside"), fp.distinct_shingles(x).alias("n")).collect()
    assert len(found) == len(TEXTS) * (len(TEXTS) + 1) // 2
    for r in found:
        one, two = shingles(TEXTS[r.a]), shingles(TEXTS[r.b])
        near = 0.15 if max(len(one), len(two)) > fp.SIZE else 1e-9
        assert r.both == pytest.approx(len(one & two) / len(one | two) if one | two else 1, abs=near)
        assert r.inside == pytest.approx(len(one & two) / len(one) if one else 1, abs=2 * near)
        assert r.n == pytest.approx(len(one), rel=0.3 if len(one) > fp.SIZE else 1e-9)


def test_merged_parts_equal_the_whole(spark):
    words = [f"w{i % 700}" for i in range(2000)]  # made up
    parts = [(g, " ".join(words[k:k + 50])) for k in range(0, 2000, 50) for g in ("a", None)] + [("empty", None), ("empty", "")]
    parts = spark.createDataFrame(parts, "source string, text string")
    merged = {r.source: r.fingerprint for r in fp.merge(fp.fingerprints(parts), ["source"]).collect()}
    every = parts.groupBy("source").agg(fp.smallest(F.flatten(F.collect_list(fp.shingle_hashes(F.col("text"))))).alias("whole"))
    assert merged == {r.source: r.whole for r in every.collect()}
    assert len(merged["a"]) == fp.SIZE and merged["empty"] == []


def test_spelled_fingerprints_read_back(known):
    again = known.withColumn("again", fp.read_spelled(fp.spelled(F.col("fingerprint"))))
    assert again.where("again <> fingerprint OR again IS NULL").isEmpty()
    assert fp.fingerprints(known.withColumn("text", F.lit("x")).where("false")).count() == 0
