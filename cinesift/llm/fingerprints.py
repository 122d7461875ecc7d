"""Fingerprints of texts: the smallest hashes of their shingles (bottom-k sketches).

A shingle is a word with up to four words before it, so that short texts have
shingles too.  A fingerprint keeps the ``SIZE`` smallest different hashes.  Two
fingerprints tell how alike their texts are and how much of one lies in the
other; one alone tells how many different shingles its text has.  Fingerprints
of parts merge into that of the whole.  Everything here is a column expression
or a DataFrame aggregate.

An empty or NULL text, or one without a word, has an empty fingerprint; two
empty fingerprints are alike (1.0), an empty and another one are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5  # in a shingle
SIZE = 128  # hashes kept: a standard error of 0.044 at most
BLANKS = r"[\x20\x09-\x0D]+"


def _of(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), 0)


def shingle_hashes(text: Column) -> Column:
    """One hash for each word of the text, of that word and the four before it; A to Z equal a to z."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BLANKS), "")
    return _of(words, lambda w: F.transform(w, lambda last, i: F.xxhash64(*[F.get(w, i - k) for k in range(WORDS - 1, 0, -1)], last)))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest different hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The fingerprint of a text as an ascending array of hashes."""
    return smallest(shingle_hashes(text), size)


def merge(parts: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each value of ``by`` from those of its parts.

    It equals the fingerprint of all their shingles.  Tasks send at most
    ``size`` hashes of a group on, however many parts it has.  Groups whose
    parts are all empty get an empty fingerprint.
    """
    hashes = parts.select(*by, F.explode_outer(column).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_hash").asc_nulls_last()))
    return (hashes.withColumn("_place", place).where(F.col("_place") <= size)
            .groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have, from 0 to 1."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(_of(union, shared))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, from 0 to 1."""
    union = distinct_shingles(F.slice(F.sort_array(F.array_union(a, b)), 1, size), size)
    shared = resemblance(a, b, size) * union
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def spelled(a: Column) -> Column:
    """A fingerprint as a string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def read_spelled(text: Column) -> Column:
    """The fingerprint that ``spelled`` wrote."""
    signed = lambda x: F.conv(x, 16, -10).cast("long")
    return F.transform(F.regexp_extract_all(text, F.lit("[0-9A-F]{16}"), F.lit(0)), signed)


def fingerprints(documents: DataFrame, text_col: str = "text", size: int = SIZE) -> DataFrame:
    """All rows and columns of ``documents`` with a ``fingerprint`` array; a column of that name is replaced."""
    return documents.withColumn("fingerprint", fingerprint(F.col(text_col), size))
