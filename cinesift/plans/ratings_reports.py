"""Reports over the rating log and the film catalogue.

Every report first reduces the raw log to current ratings (latest
``rated_at`` per user and film, ties to the greatest rating), then
aggregates per film with partial aggregation, so popular films never put
their raw rows into one task.  Top-k reports keep k rows per task and
attach titles only to those k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.dates import epoch_seconds_of_date, release_date
from cinesift.operators.ratings import (current_ratings, item_stats,
                                        most_active_user)
from cinesift.operators.relational import (count_by, join_inner_titles, top_k,
                                           with_titles)
from cinesift.tables import read_table

# Current ratings as a SQL common table expression, shared by the SQL below.
CURRENT_RATINGS_CTE = """current_ratings AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT user_id, item_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings) latest
  WHERE rn = 1)"""

ITEM_STATS_CTE = """item_stats AS (
  SELECT item_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS avg_rating
  FROM current_ratings GROUP BY item_id)"""


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies").select("item_id", "title", "release_date")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_stats(current_ratings(_ratings(spark, tables_dir)))


RATING_HISTOGRAM_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT rating, count(*) AS n FROM current_ratings GROUP BY rating ORDER BY rating"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings per star value, by star value."""
    current = current_ratings(_ratings(spark, tables_dir))
    return count_by(current, ["rating"]).orderBy("rating")


RATINGS_PER_ITEM_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT item_id, count(*) AS n FROM current_ratings GROUP BY item_id ORDER BY n, item_id"""


def ratings_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings of every rated film, least rated first."""
    current = current_ratings(_ratings(spark, tables_dir))
    return count_by(current, ["item_id"]).orderBy("n", "item_id")


MOST_RATED_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {ITEM_STATS_CTE},
top AS (SELECT item_id, n FROM item_stats ORDER BY n DESC, item_id LIMIT 10)
SELECT top.item_id, movies.title, top.n
FROM top LEFT JOIN movies ON top.item_id = movies.item_id
ORDER BY top.n DESC, top.item_id"""


def most_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k films with the most current ratings, with titles."""
    top = top_k(_stats(spark, tables_dir).select("item_id", "n"),
                [F.desc("n"), F.asc("item_id")], k)
    return (with_titles(top, _movies(spark, tables_dir), bounded=True)
            .select("item_id", "title", "n").orderBy(F.desc("n"), "item_id"))


RATING_COUNT_VIEW_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT c.item_id, movies.title, c.n
FROM (SELECT item_id, count(*) AS n FROM current_ratings GROUP BY item_id) c
JOIN movies ON c.item_id = movies.item_id
ORDER BY c.n DESC, c.item_id"""


def rating_count_view(spark: SparkSession, tables_dir: str,
                      view_name: str = "item_rating_counts",
                      catalogue_view: str = "film_catalogue") -> DataFrame:
    """All rated films in the catalogue with their counts, most rated first.

    The per-film counts are a named view that each run drops and declares
    again; the result queries the view joined to the catalogue in SQL.
    """
    current = current_ratings(_ratings(spark, tables_dir))
    _movies(spark, tables_dir).createOrReplaceTempView(catalogue_view)
    spark.sql(f"DROP VIEW IF EXISTS {view_name}")
    count_by(current, ["item_id"]).createTempView(view_name)
    return spark.sql(f"""
        SELECT v.item_id, c.title, v.n
        FROM {view_name} v JOIN {catalogue_view} c ON v.item_id = c.item_id
        ORDER BY v.n DESC, v.item_id""")


WORST_RATED_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {ITEM_STATS_CTE},
top AS (SELECT * FROM item_stats ORDER BY avg_rating, item_id LIMIT 10)
SELECT top.item_id, movies.title, top.n, top.avg_rating
FROM top LEFT JOIN movies ON top.item_id = movies.item_id
ORDER BY top.avg_rating, top.item_id"""


def worst_rated(spark: SparkSession, tables_dir: str, k: int = 10,
                min_count: int | None = None) -> DataFrame:
    """The k films with the lowest mean current rating.

    With ``min_count``, only films with more than that many ratings.
    """
    stats = _stats(spark, tables_dir)
    if min_count is not None:
        stats = stats.filter(F.col("n") > min_count)
    top = top_k(stats, [F.asc("avg_rating"), F.asc("item_id")], k)
    return (with_titles(top, _movies(spark, tables_dir), bounded=True)
            .select("item_id", "title", "n", "avg_rating")
            .orderBy("avg_rating", "item_id"))


WORST_RATED_TRUSTED_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {ITEM_STATS_CTE},
top AS (SELECT * FROM item_stats WHERE n > 10 ORDER BY avg_rating, item_id LIMIT 10)
SELECT top.item_id, movies.title, top.n, top.avg_rating
FROM top LEFT JOIN movies ON top.item_id = movies.item_id
ORDER BY top.avg_rating, top.item_id"""


def worst_rated_trusted(spark: SparkSession, tables_dir: str, min_count: int = 10,
                        k: int = 10) -> DataFrame:
    """The k worst-rated films among those with more than ``min_count``
    current ratings.  The default report of the package."""
    return worst_rated(spark, tables_dir, k=k, min_count=min_count)


OLDEST_TOP_RATED_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {ITEM_STATS_CTE}
SELECT s.item_id, movies.title, s.avg_rating,
       CAST(epoch(try_strptime(movies.release_date, '%d-%b-%Y')) AS BIGINT) AS release_time
FROM item_stats s JOIN movies ON s.item_id = movies.item_id
WHERE s.avg_rating > 4.0
ORDER BY release_time NULLS FIRST, s.item_id"""


def oldest_top_rated(spark: SparkSession, tables_dir: str, min_avg: float = 4.0) -> DataFrame:
    """Films with a mean current rating above ``min_avg``, oldest first.

    release_time is the release date at 00:00 UTC in epoch seconds; an
    unknown date is NULL and sorts first.
    """
    stats = _stats(spark, tables_dir).filter(F.col("avg_rating") > min_avg)
    movies = _movies(spark, tables_dir)
    joined = stats.join(movies, "item_id", "inner")
    return (joined.select(
                "item_id", "title", "avg_rating",
                epoch_seconds_of_date(release_date(F.col("release_date"))).alias("release_time"))
            .orderBy(F.asc_nulls_first("release_time"), "item_id"))


MOST_RATED_BAD_SQL = f"""WITH {CURRENT_RATINGS_CTE}, {ITEM_STATS_CTE}
SELECT s.item_id, movies.title, s.avg_rating, s.n
FROM item_stats s JOIN movies ON s.item_id = movies.item_id
WHERE s.avg_rating < 2.0
ORDER BY s.n DESC, s.item_id"""


def most_rated_bad(spark: SparkSession, tables_dir: str, max_avg: float = 2.0) -> DataFrame:
    """Films with a mean current rating below ``max_avg``, most rated first."""
    stats = _stats(spark, tables_dir).filter(F.col("avg_rating") < max_avg)
    return (join_inner_titles(stats, _movies(spark, tables_dir))
            .select("item_id", "title", "avg_rating", "n")
            .orderBy(F.desc("n"), "item_id"))


def user_history(spark: SparkSession, tables_dir: str,
                 user_id: int | None = None) -> DataFrame:
    """All current ratings of one user with film titles, by film id.

    Without ``user_id`` the most active user is reported.  The user filter
    sits below the deduplicating aggregate on its grouping key, so it is
    pushed into the Parquet scan.
    """
    ratings = _ratings(spark, tables_dir)
    if user_id is None:
        user_id = most_active_user(ratings)
    mine = current_ratings(ratings.filter(F.col("user_id") == F.lit(user_id)))
    return (with_titles(mine.select("item_id", "rating"), _movies(spark, tables_dir))
            .select("item_id", "title", "rating").orderBy("item_id"))


def user_history_sql(user_id: int) -> str:
    """SQL of ``user_history`` for one user."""
    return f"""WITH {CURRENT_RATINGS_CTE}
SELECT r.item_id, movies.title, r.rating
FROM current_ratings r LEFT JOIN movies ON r.item_id = movies.item_id
WHERE r.user_id = {int(user_id)}
ORDER BY r.item_id"""


RATING_BAGS_PER_ITEM_SQL = """SELECT item_id, count(*) AS n,
  list(struct_pack(user_id := user_id, rating := rating, rated_at := rated_at)
       ORDER BY user_id, rated_at, rating) AS bag
FROM ratings GROUP BY item_id"""


def rating_bags_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw rating row of each film in one sorted bag, repeats kept.

    The bag is the requested output, so each film's rows end up in one
    row; the count and the list are built in one aggregate.
    """
    ratings = _ratings(spark, tables_dir)
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct(
            F.col("user_id"), F.col("rated_at"), F.col("rating")))).alias("sorted"),
    ).select("item_id", "n", F.transform("sorted", lambda s: F.struct(
        s["user_id"].alias("user_id"), s["rating"].alias("rating"),
        s["rated_at"].alias("rated_at"))).alias("bag"))


def approx_distinct_raters(spark: SparkSession, tables_dir: str, register_bits: int = 12) -> DataFrame:
    """Estimated distinct users per film (HyperLogLog sketch).

    Sketches merge map-side, so a film's raters are never gathered in one
    place.  Sketches of 4096 registers list few raters one by one, so small
    films are exact, and are off by about 1.6 % for large ones.
    """
    ratings = _ratings(spark, tables_dir)
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(register_bits))).alias("raters_est"))


OCCUPATION_RATING_PROFILE_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT m.occupation, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM current_ratings r JOIN members m ON r.user_id = m.user_id
GROUP BY m.occupation"""


def occupation_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings, raters and mean rating per member occupation.

    Ratings are first reduced to one partial row per user (count and sum),
    so the join to profiles moves one row per user, not per rating; a very
    active user cannot skew it.
    """
    current = current_ratings(_ratings(spark, tables_dir))
    per_user = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    members = read_table(spark, tables_dir, "members").select("user_id", "occupation")
    joined = per_user.join(members, "user_id")
    return joined.groupBy("occupation").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"))


RATING_TREND_BY_MONTH_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT item_id,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER))
            AS DATE) AS month,
       count(*) AS n, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM current_ratings GROUP BY ALL"""


def rating_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings and their mean per film and UTC calendar month of
    ``rated_at``, to see films rise and fall."""
    current = current_ratings(_ratings(spark, tables_dir))
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    return current.groupBy("item_id", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))


RATINGS_BY_GENDER_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT r.item_id, m.gender, count(*) AS n, avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM current_ratings r JOIN members m ON r.user_id = m.user_id
GROUP BY ALL"""


def ratings_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings and their mean per film and member gender.

    Each current rating is joined to its member's profile on user_id; the
    sums are then partial aggregates per (film, gender), so a popular film
    sends one row per task and gender to the final aggregate.
    """
    current = current_ratings(_ratings(spark, tables_dir))
    members = read_table(spark, tables_dir, "members").select("user_id", "gender")
    return current.join(members, "user_id").groupBy("item_id", "gender").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
