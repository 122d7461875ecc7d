"""Quality rules for documents as one short-circuit cascade of SQL expressions.

Each rule rejects a text by a few measures.  A document meets the rules one
after the other and stops at the first that rejects it.  The order comes from
a sample: rules that reject most for the time they take go first.  The order
changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.session import ensure_checkpoint_dir
from cinesift.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
POSITION_BITS = 24  # of a packed window; the rest holds its hash
Measures = Mapping[str, Column]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), 0)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _equal_neighbours(sorted_items: Column, key: Callable[[Column], Column]) -> Column:
    return F.filter(sorted_items, lambda x, k: (key(x) == key(F.get(sorted_items, k + 1))) | (key(x) == key(F.get(sorted_items, k - 1))))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Sorted hashes find the windows that may repeat; only those are compared word by word.
    """
    window = lambda w, i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    packed = lambda w: F.sort_array(F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.shiftleft(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), POSITION_BITS).bitwiseOR(i.cast("long"))))
    place = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def exact(w: Column, maybe: Column) -> Column:
        spelled = F.sort_array(F.transform(maybe, lambda x: F.struct(window(w, place(x)).alias("g"), place(x).alias("i"))))
        starts = _let(spelled, lambda s: F.sort_array(F.transform(_equal_neighbours(s, lambda x: x["g"]), lambda x: x["i"])))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x))

    def count(w: Column) -> Column:
        maybe = _let(packed(w), lambda s: _equal_neighbours(s, lambda x: F.shiftright(x, POSITION_BITS)))
        return _let(maybe, lambda m: F.when(F.size(m) > 0, exact(w, m)).otherwise(0))

    return _let(words, count).cast("long")


def measures_of(text: Column) -> dict[str, Column]:
    """The measures of a text as expressions; a NULL text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    }


def base_failed(m: Measures) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


# What each rule rejects.
RULES: dict[str, Callable[[Measures], Column]] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeats_itself": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "repeated_lines": lambda m: (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "capitals": lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"],
}


def order_rules(documents: DataFrame, rules: Mapping[str, Callable[[Measures], Column]] = RULES,
                text_col: str = "text", sample_rows: int = 500) -> list[str]:
    """Names of the rules by rejected rows for each second, measured on ``sample_rows`` rows."""
    ensure_checkpoint_dir(documents.sparkSession)
    sample = documents.select(F.col(text_col).alias("text")).limit(sample_rows).checkpoint()
    measures, gain = measures_of(F.col("text")), {}
    sample.agg(F.max(F.length("text"))).collect()
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects(measures))).collect()[0][0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def first_rejection(order: list[str], measures: Measures,
                    rules: Mapping[str, Callable[[Measures], Column]] = RULES) -> Column:
    """The first rule in ``order`` that rejects the text, NULL if none does; later rules are not computed."""
    return F.coalesce(*[F.when(rules[name](measures), name) for name in order])


def passing(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows that no rule rejects, with all their columns.

    Empty and NULL texts are too short.  Repeated rows stay or go together.
    """
    rejected = first_rejection(order_rules(documents, text_col=text_col), measures_of(F.col(text_col)))
    return documents.where(rejected.isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and the verdict of the rules."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    order = [name for name in order_rules(documents) if name not in ("too_short", "repeats_itself")]
    inline = measures_of(F.col("text"))
    told = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = documents.select("doc_id", "text", *[inline[m].alias(m) for m in told])
    known = inline | {m: F.col(m) for m in told}
    rejected = F.when(base_failed(known), "base").otherwise(first_rejection(order, known))
    return (measured.select("doc_id", *told, base_failed(known).alias("base_failed"), rejected.alias("rejected_by"))
            .withColumn("kept", F.col("rejected_by").isNull()))
