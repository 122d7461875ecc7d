"""Round trips through stores: keyed tables, document collections, wide
rows, cells, and the catalogue import-and-export job.

Each job takes the folder it writes to; without one it takes a new folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.dates import release_date
from cinesift.operators.ratings import current_ratings, most_active_user
from cinesift.session import shared_folder
from cinesift.sources.catalog import external_table, publish_directory
from cinesift.sources.files import commit_version, current_version, new_version
from cinesift.sources.stores import (DocumentCollection, KeyedTable, fetch_cells,
                                     jdbc_read, jdbc_write, to_cells, wide_rows)
from cinesift.tables import read_table

PROFILE_SCHEMA = "user_id BIGINT, age INT, gender STRING, occupation STRING, zip STRING"
PROFILE_COLUMNS = ("user_id", "age", "gender", "occupation", "zip")
RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT"
STORE_BATCH = 5000


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members").select(*PROFILE_COLUMNS)


def _folder(spark: SparkSession, given: str | None, purpose: str) -> str:
    return given or shared_folder(spark, purpose)


YOUNG_USERS_SQL = """SELECT user_id, age, gender, occupation, zip FROM members WHERE age < 20"""


def young_users_keyed_store(spark: SparkSession, tables_dir: str, below: int = 20,
                            store_dir: str | None = None) -> DataFrame:
    """Upsert profiles into a store keyed by user_id, read the store back,
    and list members younger than ``below``."""
    store = KeyedTable(spark, _folder(spark, store_dir, "member-store"), ["user_id"],
                       PROFILE_SCHEMA)
    stored = store.upsert(_profiles(spark, tables_dir))
    return stored.filter(F.col("age") < below)


def young_users_document_store(spark: SparkSession, tables_dir: str, below: int = 20,
                               collection_dir: str | None = None) -> DataFrame:
    """Append profiles as documents, read them back with a declared schema,
    and list members younger than ``below``; every run appends again."""
    docs = DocumentCollection(spark, _folder(spark, collection_dir, "member-docs"),
                              PROFILE_SCHEMA)
    docs.append(_profiles(spark, tables_dir))
    return docs.read().filter(F.col("age") < below)


USERS_PER_OCCUPATION_SQL = """SELECT occupation, count(DISTINCT user_id) AS n FROM members
WHERE occupation IS NOT NULL GROUP BY occupation"""


def users_per_occupation(spark: SparkSession, tables_dir: str,
                         store_dir: str | None = None, jdbc_url: str | None = None,
                         table: str = "members", batch: int = STORE_BATCH) -> DataFrame:
    """Store profiles keyed by user_id, read back id and occupation only, and
    count members per occupation.

    With ``jdbc_url`` the store is that database table, which must exist
    with user_id as its primary key (inserts of ``batch`` rows; the job never
    drops it); a key that is there already fails the insert.  Otherwise it is a
    keyed table on shared storage.
    """
    profiles = _profiles(spark, tables_dir)
    if jdbc_url:
        jdbc_write(profiles, jdbc_url, table, batch=batch, mode="append")
        back = jdbc_read(spark, jdbc_url, table, ["user_id", "occupation"])
    else:
        store = KeyedTable(spark, _folder(spark, store_dir, "occupation-store"),
                           ["user_id"], PROFILE_SCHEMA)
        back = store.upsert(profiles).select("user_id", "occupation")
    per_user = back.filter(F.col("occupation").isNotNull()).distinct()
    return per_user.groupBy("occupation").agg(F.count(F.lit(1)).alias("n"))


RATINGS_KEYED_UPSERT_SQL = """SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings) r WHERE rn = 1"""


def ratings_keyed_upsert(spark: SparkSession, tables_dir: str,
                         store_dir: str | None = None) -> DataFrame:
    """Merge the rating log into a table keyed by (user_id, item_id) where
    the latest rating (then the greatest) survives; merging again changes
    nothing."""
    store = KeyedTable(spark, _folder(spark, store_dir, "rating-store"),
                       ["user_id", "item_id"], RATING_SCHEMA, order=["rated_at", "rating"], resolve=current_ratings)
    ratings = read_table(spark, tables_dir, "ratings").select("user_id", "item_id", "rating",
                                                              "rated_at")
    return store.upsert(ratings)


RATING_WIDE_ROWS_SQL = """SELECT user_id, map_from_entries(list(struct_pack(
    k := CAST(item_id AS VARCHAR), v := CAST(rating AS VARCHAR)))) AS cells
FROM (SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings) r WHERE rn = 1) c
GROUP BY user_id"""


def _build_wide(spark: SparkSession, tables_dir: str, table_dir: str,
                name: str = "rating_wide_rows") -> DataFrame:
    """Drop the wide table and declare it again over a freshly written version."""
    current = current_ratings(read_table(spark, tables_dir, "ratings"))
    wide = wide_rows(current, "user_id", F.col("item_id").cast("string"),
                     F.col("rating").cast("string"))
    version = new_version(table_dir)
    wide.write.parquet(version)
    commit_version(spark, table_dir, version)
    return external_table(spark, name, current_version(spark, table_dir),
                          "user_id BIGINT, cells MAP<STRING,STRING>", "parquet")


def rating_wide_rows(spark: SparkSession, tables_dir: str,
                     table_dir: str | None = None) -> DataFrame:
    """Rebuild the wide rating table: one row per user mapping film id to
    the current rating, both as text; then read it back."""
    return _build_wide(spark, tables_dir, _folder(spark, table_dir, "wide-ratings"))


def fetch_user_ratings(spark: SparkSession, tables_dir: str,
                       user_ids: Sequence[int] | None = None,
                       table_dir: str | None = None) -> DataFrame:
    """Every cell of the requested users in the wide rating table.

    Without ``user_ids`` the most active user is fetched.  A table that
    ``table_dir`` already holds is read as it is; otherwise it is built first.
    """
    if user_ids is None:
        user_ids = [most_active_user(read_table(spark, tables_dir, "ratings"))]
    version = current_version(spark, table_dir) if table_dir else None
    wide = (spark.read.parquet(version) if version else
            _build_wide(spark, tables_dir, _folder(spark, table_dir, "wide-ratings")))
    keys = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id BIGINT")
    return fetch_cells(wide, "user_id", keys)


def fetch_user_ratings_sql(user_ids: Sequence[int]) -> str:
    ids = ", ".join(str(int(u)) for u in sorted(set(user_ids)))
    return f"""SELECT user_id, CAST(item_id AS VARCHAR) AS qualifier,
  CAST(rating AS VARCHAR) AS value FROM ({RATINGS_KEYED_UPSERT_SQL}) c
WHERE user_id IN ({ids})"""


MEMBER_CELLS_SQL = """SELECT * FROM (
  SELECT CAST(user_id AS VARCHAR) AS row_key, 'userinfo' AS family, 'age' AS qualifier,
         CAST(age AS VARCHAR) AS value FROM members
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'userinfo', 'gender', gender FROM members
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'userinfo', 'occupation', occupation FROM members
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'userinfo', 'zip', zip FROM members) c
WHERE value IS NOT NULL"""


def member_cells(spark: SparkSession, tables_dir: str, family: str = "userinfo",
                 table_dir: str | None = None) -> DataFrame:
    """Profiles as family-qualified cells keyed by user id, written to the
    cell table and read back."""
    cells = to_cells(_profiles(spark, tables_dir), "user_id",
                     ["age", "gender", "occupation", "zip"], family)
    target = _folder(spark, table_dir, "member-cells")
    version = new_version(target)
    cells.write.parquet(version)
    commit_version(spark, target, version)
    return spark.read.schema("row_key STRING, family STRING, qualifier STRING, value STRING") \
        .parquet(current_version(spark, target))


OLD_ITEMS_EXPORT_SQL = """SELECT item_id, title, CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE)
  AS release_date
FROM movies WHERE try_strptime(release_date, '%d-%b-%Y') < DATE '1940-01-01'
ORDER BY release_date, item_id"""

CATALOGUE_SCHEMA = ("item_id BIGINT, title STRING, release_date STRING, "
                    "video_release STRING, link STRING")
# Comma-separated staging files with RFC 4180 quoting, blanks kept.
STAGING_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "header": "false",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                   "multiLine": "true", "nullValue": "\\N", "emptyValue": '""'}
# Export layout: Ctrl-A between fields, NULL written as \N, no quoting.
EXPORT_OPTIONS = {"sep": "\x01", "nullValue": "\\N", "emptyValue": "", "quote": "", "header": "false",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def old_items_export(spark: SparkSession, tables_dir: str, before: str = "1940-01-01",
                     work_dir: str | None = None, table: str = "catalogue_copy") -> DataFrame:
    """Copy the catalogue to a cleared staging folder, declare an external
    table over the copy, and replace the export folder's content with the films
    released before ``before``, oldest first.  Returns the export read back.
    """
    base = _folder(spark, work_dir, "catalogue-export")
    # A fresh staging folder per run is the cleared staging directory.
    staging = new_version(os.path.join(base, "staging"))
    export = os.path.join(base, "export")
    catalogue = read_table(spark, tables_dir, "movies").select(
        "item_id", "title", "release_date", "video_release", "link")
    catalogue.write.options(**STAGING_OPTIONS).csv(staging)
    copy = external_table(spark, table, staging, CATALOGUE_SCHEMA, "csv", STAGING_OPTIONS)
    released = F.col("released")
    old = (copy.select("item_id", "title", release_date(F.col("release_date")).alias("released"))
           .filter(released < F.lit(before).cast("date"))
           .select("item_id", "title", released.alias("release_date"))
           .orderBy("release_date", "item_id"))
    current = publish_directory(old, export)
    exported = (spark.read.schema("item_id BIGINT, title STRING, release_date DATE")
                .options(**EXPORT_OPTIONS).csv(current))
    return exported.orderBy("release_date", "item_id")
