"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinesift.llm.texts import UNIT, pieces, slices
from cinesift.tables import read_table

# Distinct units whose counts a task remembers; beyond it the memory starts anew.
REMEMBERED_UNITS = 400_000


def _byte_level(model: dict) -> bool:
    """Whether the vocabulary always cuts between a word and white space."""
    cut = model.get("pre_tokenizer") or {}
    return (cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space") and not model.get("normalizer")
            and all(not t["lstrip"] and not t["rstrip"] and not t["single_word"]
                    and not any(c.isspace() for c in t["content"])
                    for t in model.get("added_tokens", ())))


def _counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(content.decode())
    model.no_truncation()
    model.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(e) for e in model.encode_batch(texts, add_special_tokens=False)]

    if not _byte_level(json.loads(content)):
        return whole
    known: dict[str, int] = {}

    def by_unit(texts: list[str]) -> list[int]:
        counts = []
        for text in texts:
            total = 0
            for piece in pieces(text):
                units = UNIT.findall(piece)
                if len(known) > REMEMBERED_UNITS:
                    known.clear()
                new = iter(set(units).difference(known))
                while some := list(islice(new, 10_000)):
                    known.update(zip(some, whole(some)))
                total += sum(map(known.__getitem__, units))
            counts.append(total)
        return counts

    return by_unit


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, n_tokens and over_limit for every row.

    ``vocabulary`` is the path of a tokenizers (.json) or sentencepiece
    (.model) file on the machine that plans the job; its content travels with the tasks.  Texts
    are encoded without added special tokens; a special token's string inside
    a text counts as the library counts it.  A NULL text is an empty one, with
    no tokens.  Repeated rows stay, and other columns are left out.

    Texts reach the encoder in slices of equal bytes.  Where the vocabulary
    always cuts between a word and white space, texts are split there and each
    distinct unit is encoded once in a task; only lengths are kept.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    name = os.path.basename(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counter(name, content)
        for batch in slices(batches, 1):
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.compute.cast(pa.compute.binary_length(batch.column(1)), pa.int64()),
                 pa.array(counts(texts), pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([rows.schema[0], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of ``documents`` with the byte-level vocabulary of 50,257 ids."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
