"""Rating, member, weather, purchase and word-count reports against SQL."""

from __future__ import annotations

import math

import pytest
from cinesift.plans import ratings_reports as rr
from cinesift.plans import small_reports as small
from tests.helpers import assert_same_bag, assert_same_list, rows_of


def test_user_history_matches_sql(spark, sf001, duck001):
    actual = rows_of(rr.user_history(spark, sf001, user_id=7))
    assert_same_list(actual, duck001.execute(rr.user_history_sql(7)).fetchall())


def test_rating_bags_match_sql(spark, sf001, duck001):
    actual = rows_of(rr.rating_bags_per_item(spark, sf001))
    expected = duck001.execute(rr.RATING_BAGS_PER_ITEM_SQL).fetchall()
    assert_same_bag(actual, expected)


def test_approx_distinct_raters_within_bounds(spark, sf001, duck001):
    est = dict(rows_of(rr.approx_distinct_raters(spark, sf001)))
    exact = dict(duck001.execute(
        "SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY item_id").fetchall())
    assert est.keys() == exact.keys()
    close = 0
    for item, n in exact.items():
        err = abs(est[item] - n) / n
        assert est[item] >= 1 and err <= 0.15
        if n <= 100:
            assert err <= 0.05
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def test_added_reports_match_sql(spark, sf001, duck001):
    from cinesift.plans.weblog_reports import STATUS_BY_HOUR_SQL, status_by_hour
    duck001.execute("CREATE OR REPLACE VIEW members AS SELECT * FROM read_parquet("
                    f"'{sf001}/members.parquet')")
    for job, sql in ((small.station_extremes, small.STATION_EXTREMES_SQL),
                     (rr.occupation_rating_profile, rr.OCCUPATION_RATING_PROFILE_SQL),
                     (status_by_hour, STATUS_BY_HOUR_SQL),
                     (rr.rating_trend_by_month, rr.RATING_TREND_BY_MONTH_SQL),
                     (rr.ratings_by_gender, rr.RATINGS_BY_GENDER_SQL),
                     (small.station_precipitation, small.STATION_PRECIPITATION_SQL)):
        actual = rows_of(job(spark, sf001))
        assert actual
        assert_same_bag(actual, duck001.execute(sql).fetchall())
