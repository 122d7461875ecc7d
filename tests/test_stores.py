"""Store round trips: results, reruns and append semantics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinesift.plans import store_jobs as stores
from tests.helpers import assert_same_bag, assert_same_list, rows_of


def test_keyed_store_is_idempotent(spark, sf001, duck001, scratch):
    store = os.path.join(scratch, "members")
    first = rows_of(stores.young_users_keyed_store(spark, sf001, store_dir=store))
    again = rows_of(stores.young_users_keyed_store(spark, sf001, store_dir=store))
    expected = duck001.execute(stores.YOUNG_USERS_SQL).fetchall()
    assert_same_bag(first, expected)
    assert_same_bag(again, expected)


def test_document_store_appends(spark, sf001, duck001, scratch):
    docs = os.path.join(scratch, "docs")
    first = rows_of(stores.young_users_document_store(spark, sf001, collection_dir=docs))
    expected = duck001.execute(stores.YOUNG_USERS_SQL).fetchall()
    assert_same_bag(first, expected)
    second = rows_of(stores.young_users_document_store(spark, sf001, collection_dir=docs))
    assert_same_bag(second, expected + expected)


def test_users_per_occupation(spark, sf001, duck001, scratch):
    got = rows_of(stores.users_per_occupation(spark, sf001, store_dir=scratch))
    assert_same_bag(got, duck001.execute(stores.USERS_PER_OCCUPATION_SQL).fetchall())


def test_ratings_keyed_upsert_merges_again_unchanged(spark, sf001, duck001, scratch):
    expected = duck001.execute(stores.RATINGS_KEYED_UPSERT_SQL).fetchall()
    assert_same_bag(rows_of(stores.ratings_keyed_upsert(spark, sf001, store_dir=scratch)),
                    expected)
    assert_same_bag(rows_of(stores.ratings_keyed_upsert(spark, sf001, store_dir=scratch)),
                    expected)


def test_keyed_upsert_keeps_later_rating(spark, scratch):
    from cinesift.sources.stores import KeyedTable
    table = KeyedTable(spark, os.path.join(scratch, "kt"), ["user_id", "item_id"],
                       stores.RATING_SCHEMA, order=["rated_at", "rating"])
    later = spark.createDataFrame([(1, 7, 5, 200)], stores.RATING_SCHEMA)
    earlier = spark.createDataFrame([(1, 7, 2, 100), (1, 8, 3, 100)], stores.RATING_SCHEMA)
    table.upsert(later)
    got = rows_of(table.upsert(earlier))
    assert sorted(got) == [(1, 7, 5, 200), (1, 8, 3, 100)]


def test_merge_touches_only_buckets_with_new_rows(spark, scratch):
    from cinesift.sources.stores import KeyedTable
    table = KeyedTable(spark, os.path.join(scratch, "kt"), ["id"], "id BIGINT, name STRING", buckets=8)
    files = lambda: {d: len(os.listdir(os.path.join(table.path, d))) for d in os.listdir(table.path) if d.startswith("_bucket")}
    row = lambda i, name: spark.createDataFrame([(i, name)], "id BIGINT, name STRING")
    table.merge(spark.range(200).select("id", F.lit("old").alias("name")))
    before = files()
    table.merge(row(7, "new"))
    after = files()
    assert len(before) == 8 and sum(after[d] != before[d] for d in before) == 1
    table.merge(row(7, None))  # without an order, the last merge counts
    assert rows_of(table.lookup(row(7, "").union(row(900, "")))) == [(7, None)]
    assert table.read().count() == 200 and table.read().where("name = 'old'").count() == 199


def test_rating_wide_rows(spark, sf001, duck001, scratch):
    got = rows_of(stores.rating_wide_rows(spark, sf001, table_dir=scratch))
    again = rows_of(stores.rating_wide_rows(spark, sf001, table_dir=scratch))
    expected = duck001.execute(stores.RATING_WIDE_ROWS_SQL).fetchall()
    assert_same_bag(got, expected)
    assert_same_bag(again, expected)


def test_fetch_user_ratings(spark, sf001, duck001, scratch):
    ids = [3, 3, 5, 10**12]
    got = rows_of(stores.fetch_user_ratings(spark, sf001, user_ids=ids, table_dir=scratch))
    assert_same_bag(got, duck001.execute(stores.fetch_user_ratings_sql(ids)).fetchall())
    written = sorted(os.listdir(scratch))
    assert_same_bag(rows_of(stores.fetch_user_ratings(spark, sf001, user_ids=ids, table_dir=scratch)), got)
    assert sorted(os.listdir(scratch)) == written  # the second time, nothing is built


def test_member_cells(spark, sf001, duck001, scratch):
    got = rows_of(stores.member_cells(spark, sf001, table_dir=scratch))
    assert_same_bag(got, duck001.execute(stores.MEMBER_CELLS_SQL).fetchall())


def test_old_items_export_rerun(spark, sf001, duck001, scratch):
    expected = duck001.execute(stores.OLD_ITEMS_EXPORT_SQL).fetchall()
    first = rows_of(stores.old_items_export(spark, sf001, work_dir=scratch))
    assert first
    assert_same_list(first, expected)
    assert_same_list(rows_of(stores.old_items_export(spark, sf001, work_dir=scratch)), expected)
    from cinesift.sources.files import current_version
    export = current_version(spark, os.path.join(scratch, "export"))
    text = "".join(open(os.path.join(export, f), encoding="utf-8").read()
                   for f in os.listdir(export) if f.startswith("part-"))
    assert "\x01" in text
