"""Keyed aggregates, top-k and dimension lookups.

All aggregates are built-in Spark aggregates, so each plans as a partial
(map-side) aggregate, one shuffle on the key, and a final aggregate: a hot
key sends one partial row per map task, never its raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], column: str | None = None,
             name: str = "n") -> DataFrame:
    """Rows per key; with ``column``, only rows where it is not NULL."""
    counter = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counter.alias(name))


def integer_mean_by(df: DataFrame, keys: Sequence[str], value: str,
                    name: str = "mean") -> DataFrame:
    """Sum divided by count, truncated toward zero (integer division)."""
    return df.groupBy(*keys).agg(
        F.expr(f"sum(`{value}`) div count(`{value}`)").alias(name))


def stats_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count and mean of ``value`` per key in a single aggregate."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(F.col(value).cast("double")).alias("avg_rating"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as TakeOrderedAndProject:
    each task keeps k rows, so nothing data-sized is sorted or shuffled)."""
    return df.orderBy(*order).limit(k)


def with_titles(df: DataFrame, movies: DataFrame, key: str = "item_id",
                movie_key: str = "item_id", bounded: bool = False) -> DataFrame:
    """Attach ``title`` by a left join; a missing film gives NULL.

    ``bounded=True`` promises ``df`` has a small, fixed number of rows (a
    top-k result).  The catalogue is then first cut down by a semi join that
    broadcasts only ``df``'s keys, so neither the catalogue nor the ratings
    are shuffled and only k titles are broadcast back.  Otherwise a plain
    join lets adaptive execution choose a broadcast from measured sizes.
    """
    titles = movies.select(F.col(movie_key).alias(key), "title")
    if bounded:
        wanted = F.broadcast(df.select(key))
        titles = F.broadcast(titles.join(wanted, key, "left_semi"))
    return df.join(titles, key, "left")


def join_inner_titles(df: DataFrame, movies: DataFrame, key: str = "item_id") -> DataFrame:
    """Inner join of an aggregate to the catalogue: films missing from it drop."""
    return df.join(movies.select(F.col("item_id").alias(key), "title"), key, "inner")


def join_self_pairs(ratings: DataFrame, key: str = "user_id", item: str = "item_id",
                    value: str = "rating") -> DataFrame:
    """(key, item_a, item_b, rating_a, rating_b) for every two items of one
    key with item_a < item_b; repeated rows multiply."""
    a = ratings.select(key, F.col(item).alias("item_a"), F.col(value).alias("rating_a"))
    b = ratings.select(key, F.col(item).alias("item_b"), F.col(value).alias("rating_b"))
    return a.join(b, key).filter(F.col("item_a") < F.col("item_b"))


def count_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: all rows and those matching ``predicate``, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(predicate).alias("n_matching"))


def filter_having(stats: DataFrame, column: str, above: float | None = None,
                  below: float | None = None) -> DataFrame:
    """Strict thresholds on an aggregate column."""
    if above is not None:
        stats = stats.filter(F.col(column) > above)
    if below is not None:
        stats = stats.filter(F.col(column) < below)
    return stats


def limit_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows as a preview; with ``order``, the first n in that order."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def frequent_values(df: DataFrame, column: str, phi: float, error: float) -> DataFrame:
    """(``column``, n_est) of the values that take a share of at least ``phi``
    of the non-NULL rows, from one mergeable sketch of bounded size.

    A sketch that tracks m values is at most 3.5 / m of the rows off, so ten
    values per ``error`` keep well within it, if ``phi`` is over twice the error.
    """
    present = df.select(column).filter(F.col(column).isNotNull())
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(1 / (phi - error))), F.lit(math.ceil(10 / error)))
    return (present.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
            .select("total", F.inline("top"))
            .filter(F.col("count") >= F.lit(phi) * F.col("total"))
            .select(F.col("item").alias(column), F.col("count").alias("n_est")))
