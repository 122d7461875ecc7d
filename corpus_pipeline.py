"""From raw documents to token ids in five stages.

Each stage gets the documents that the one before it kept, written as Parquet
and read again, and returns them with the columns of ``documents``; the last
one returns token ids and the text that they stand for.

NULL, empty and very short texts fail the quality rules.  Repeated rows of one
id stay together through the first two stages; then each is a copy of the
other, so long ones lose their text.  ``documents`` may have further columns of any name.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import byte_pairs, contamination, quality_rules, repeated_passages, similar_documents
from cinesift.llm.components import stored
from cinesift.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality_rules.passing(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of copies and near copies."""
    return similar_documents.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur elsewhere; documents left without a word go."""
    carried = docs.select(F.struct(*docs.columns).alias("carried"), "doc_id", "text")
    left = repeated_passages.without_repeats(carried, keep=["carried"], as_text=True)
    left = left.where((F.col("n_removed") == 0) | F.col("remaining").rlike(r"\S"))
    new = {"text": F.col("remaining")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("remaining").cast(docs.schema["n_chars"].dataType)
    return left.select(*[new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``."""
    return contamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-pair encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
