"""The rating log as tables for further reports: monthly facts, and the periods in which ratings held."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.functions.dates import release_date
from cinesift.operators.ratings import current_ratings
from cinesift.session import shared_folder
from cinesift.sources.stores import KeyedTable
from cinesift.tables import read_table

RATING_FACT_TABLE_SQL = """SELECT user_id, item_id, rating, to_timestamp(rated_at) AS rated_at,
  strftime(to_timestamp(rated_at), '%Y-%m') AS rated_month, title,
  CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) AS release_date, age, gender, occupation
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS latest FROM ratings) r
JOIN movies USING (item_id) JOIN members USING (user_id) WHERE latest = 1"""

FACTS = ("user_id", "item_id", "rating", "rated_at", "rated_month", "title", "release_date", "age", "gender", "occupation")
FACTS_VIEW, ORPHANS_VIEW = "rating_facts", "orphaned_ratings"


def _publish(rows: DataFrame, view: str, *partition_by: str) -> DataFrame:
    """Writes the rows to a new folder and lets the catalog's view name it, in place of the one before."""
    folder = shared_folder(rows.sparkSession, view)
    rows.repartition(*partition_by).write.partitionBy(*partition_by).parquet(folder) if partition_by else rows.write.parquet(folder)
    rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns).createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def load_rating_facts(ratings: DataFrame, movies: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current ratings with film and member attributes, and those without a film or member.

    Both are written anew and replace what the views ``rating_facts``, partitioned by
    month, and ``orphaned_ratings`` showed before.  So loading again
    changes nothing, and a rating that was renewed leaves its earlier month.
    """
    films = movies.select("item_id", "title", release_date(F.col("release_date")).alias("release_date"), F.lit(True).alias("film"))
    people = members.select("user_id", "age", "gender", "occupation", F.lit(True).alias("member"))
    joined = current_ratings(ratings).join(films, "item_id", "left").join(people, "user_id", "left")
    at = F.timestamp_seconds("rated_at")
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")), "yyyy-MM")
    known = F.col("film").isNotNull() & F.col("member").isNotNull()
    facts = joined.where(known).withColumn("rated_month", month).withColumn("rated_at", at).select(*FACTS)
    orphans = joined.where(~known).select("user_id", "item_id", "rating", at.alias("rated_at"))
    return _publish(facts, FACTS_VIEW, "rated_month"), _publish(orphans, ORPHANS_VIEW)


def rating_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the rating log into the fact table and returns it."""
    return load_rating_facts(*[read_table(spark, tables_dir, name) for name in ("ratings", "movies", "members")])[0]


RATING_HISTORY_SQL = """WITH once AS (SELECT user_id, item_id, rated_at, max(rating) AS rating FROM ratings GROUP BY ALL),
changed AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS before FROM once)
SELECT user_id, item_id, rating, to_timestamp(rated_at) AS valid_from,
  to_timestamp(lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at)) AS valid_to
FROM changed WHERE before IS NULL OR before <> rating"""


def rating_periods(ratings: DataFrame) -> DataFrame:
    """The periods in which each rating held, from one rating per user, film and moment."""
    ordered = Window.partitionBy("user_id", "item_id").orderBy("rated_at")
    changed = ratings.withColumn("before", F.lag("rating").over(ordered)).where("before IS NULL OR before <> rating")
    return changed.select("user_id", "item_id", "rating", F.timestamp_seconds("rated_at").alias("valid_from"),
                          F.timestamp_seconds(F.lead("rated_at").over(ordered)).alias("valid_to"))


def rating_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merges the rating log into a table of all ratings ever given and returns the period of each.

    Parts of the log may come in any order or twice: a moment's rating is stored
    once, the greatest counts, and periods follow from what is stored.
    """
    store = KeyedTable(spark, os.path.join(work_dir or shared_folder(spark, "rating-history"), "ratings"), ["user_id", "item_id", "rated_at"],
                       "user_id BIGINT, item_id BIGINT, rated_at BIGINT, rating INT", order=["rating"],
                       resolve=lambda rows: rows.groupBy("user_id", "item_id", "rated_at").agg(F.max("rating").alias("rating")))
    return rating_periods(store.upsert(read_table(spark, tables_dir, "ratings")))
