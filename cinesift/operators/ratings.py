"""The rating log: current ratings and per-film statistics.

The raw log holds exact repeats and re-ratings.  A film's *current* rating
by a user is the row with the latest ``rated_at``; on a tie, the greatest
rating.  Both are packed into one BIGINT that orders exactly like the pair
(rated_at, rating), so the choice is a plain ``max`` per (user, item): a
hash aggregate with map-side combining, where repeats collapse before the
shuffle and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.relational import stats_by

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at")

# rated_at * 2^21 + (rating + 2^20): exact and order-preserving for ratings
# in [-2^20, 2^20) and |rated_at| < 2^42 seconds; other rows stop the job.
RATING_BITS = 21
RATING_OFFSET = 1 << (RATING_BITS - 1)
MAX_ABS_TIME = 1 << 42


def _packed(rating: Column, rated_at: Column) -> Column:
    fits = (rating >= -RATING_OFFSET) & (rating < RATING_OFFSET) & \
        (F.abs(rated_at) < MAX_ABS_TIME)
    packed = F.shiftleft(rated_at.cast("bigint"), RATING_BITS) + \
        (rating.cast("bigint") + F.lit(RATING_OFFSET))
    return F.when(fits, packed).otherwise(F.raise_error(F.concat(
        F.lit("rating or rated_at out of range: "), rating.cast("string"), F.lit(" "),
        rated_at.cast("string"))))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest rating, ties to the greatest."""
    latest = F.max(_packed(F.col("rating"), F.col("rated_at"))).alias("latest")
    low = F.col("latest").bitwiseAND(F.lit((1 << RATING_BITS) - 1))
    return (ratings.select(*RATING_COLUMNS)
            .groupBy("user_id", "item_id").agg(latest)
            .select("user_id", "item_id",
                    (low - F.lit(RATING_OFFSET)).cast("int").alias("rating"),
                    F.shiftright(F.col("latest"), RATING_BITS).alias("rated_at")))


def item_stats(current: DataFrame) -> DataFrame:
    """Per item_id: n current ratings and their mean as a double.

    Aggregating by item after the (user, item) aggregate costs a second
    shuffle, but it is a partial aggregate: a blockbuster film sends one
    row per map task, so the hot item never lands whole in one task.
    """
    return stats_by(current, ["item_id"], "rating")


def most_rated_item(ratings: DataFrame) -> int | None:
    """The film with the most current ratings (smallest id on ties)."""
    row = (item_stats(current_ratings(ratings))
           .orderBy(F.desc("n"), "item_id").select("item_id").first())
    return None if row is None else int(row[0])


def most_active_user(ratings: DataFrame) -> int | None:
    """The user with the most current ratings (smallest id on ties)."""
    row = (current_ratings(ratings).groupBy("user_id").count()
           .orderBy(F.desc("count"), "user_id").select("user_id").first())
    return None if row is None else int(row[0])
