"""Reports over member profiles (the friends list doubles as profiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.relational import count_by, integer_mean_by
from cinesift.tables import read_table

MEMBER_COLUMNS = ("user_id", "name", "age", "gender", "occupation", "zip", "num_friends")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members").select(*MEMBER_COLUMNS)


TEENAGERS_SQL = """SELECT user_id, name, age, num_friends FROM members
WHERE age BETWEEN 13 AND 19"""


def teenagers(spark: SparkSession, tables_dir: str, view_name: str = "people") -> DataFrame:
    """Members aged 13 to 19 inclusive, selected in SQL over a temporary view."""
    _members(spark, tables_dir).createOrReplaceTempView(view_name)
    return spark.sql(
        f"SELECT user_id, name, age, num_friends FROM {view_name} "
        "WHERE age BETWEEN :lo AND :hi", args={"lo": 13, "hi": 19})


AGE_HISTOGRAM_SQL = "SELECT age, count(*) AS n FROM members GROUP BY age"


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per age, NULL age included as its own group."""
    return count_by(_members(spark, tables_dir), ["age"])


AGES_IN_TEN_YEARS_SQL = """SELECT user_id, name, CAST(age + 10 AS INTEGER) AS age_in_ten_years
FROM members"""


def ages_in_ten_years(spark: SparkSession, tables_dir: str, years: int = 10) -> DataFrame:
    """Each member's name with the age plus ``years`` (NULL stays NULL)."""
    members = _members(spark, tables_dir)
    return members.select("user_id", "name",
                          (F.col("age") + F.lit(years)).cast("int").alias("age_in_ten_years"))


PEOPLE_UNDER_21_SQL = """SELECT user_id, name, age, gender, occupation, zip, num_friends
FROM members WHERE age < 21"""


def people_under(spark: SparkSession, tables_dir: str, below: int = 21) -> DataFrame:
    """Members strictly younger than ``below``; NULL ages never qualify."""
    return _members(spark, tables_dir).filter(F.col("age") < below)


def people_under_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members younger than 21."""
    return people_under(spark, tables_dir, 21)


FRIENDS_BY_AGE_SQL = """SELECT age, CAST(trunc(sum(num_friends) / count(num_friends)) AS BIGINT)
  AS avg_friends
FROM members WHERE age IS NOT NULL AND num_friends IS NOT NULL
GROUP BY age ORDER BY age"""


def friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friend count per age, truncated toward zero, youngest first."""
    members = (_members(spark, tables_dir)
               .filter(F.col("age").isNotNull() & F.col("num_friends").isNotNull()))
    return (integer_mean_by(members, ["age"], "num_friends", name="avg_friends")
            .orderBy("age"))
