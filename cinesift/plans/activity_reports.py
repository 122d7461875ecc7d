"""Who is active, for how long, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.functions.weblog import parse_access_log, request_url
from cinesift.operators.ratings import current_ratings
from cinesift.plans.ratings_reports import CURRENT_RATINGS_CTE
from cinesift.plans.weblog_reports import PARSED_LOG_CTE
from cinesift.tables import read_table

MEMBER_ACTIVITY_BY_AGE_SQL = f"""WITH {CURRENT_RATINGS_CTE}
SELECT CAST(m.age // 10 * 10 AS INTEGER) AS age_from, count(*) AS n,
  avg(CAST(r.rating AS DOUBLE)) AS mean_rating
FROM current_ratings r LEFT JOIN members m ON r.user_id = m.user_id GROUP BY ALL"""


def _rated_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, sum and last time of each user's current ratings."""
    return current_ratings(read_table(spark, tables_dir, "ratings")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.max("rated_at").alias("last"))


def member_activity_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings and their mean per ten years of age.

    Users without a profile or an age form the band NULL.  Ratings are added
    up per user first, so the join sees one row for each.
    """
    members = read_table(spark, tables_dir, "members").select("user_id", "age")
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from")
    return (_rated_by_member(spark, tables_dir).join(members, "user_id", "left").groupBy(band)
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")))


MEMBER_OVERVIEW_SQL = f"""WITH {CURRENT_RATINGS_CTE},
rated AS (SELECT user_id, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean, max(rated_at) AS last
          FROM current_ratings GROUP BY user_id),
acted AS (SELECT msg_key, count(*) AS n, max(ts) AS last FROM topic_records
          WHERE topic = 'audit_trail' GROUP BY msg_key)
SELECT m.user_id, m.name, m.age, coalesce(r.n, 0) AS n_ratings, r.mean AS mean_rating,
  to_timestamp(r.last) AS last_rated, coalesce(a.n, 0) AS n_actions, a.last AS last_action
FROM members m LEFT JOIN rated r ON m.user_id = r.user_id
LEFT JOIN acted a ON a.msg_key = 'user-' || m.user_id"""


def member_overview(spark: SparkSession, tables_dir: str, topic: str = "audit_trail") -> DataFrame:
    """Every member with their current ratings and account actions, to see who has gone quiet.

    Both logs are summed up per member before they are joined, so neither multiplies the other.
    """
    members = read_table(spark, tables_dir, "members").select("user_id", "name", "age")
    acted = (read_table(spark, tables_dir, "topic_records").where(F.col("topic") == topic).groupBy("msg_key")
             .agg(F.count(F.lit(1)).alias("actions"), F.max("ts").alias("last_action")))
    return (members.join(_rated_by_member(spark, tables_dir), "user_id", "left")
            .withColumn("msg_key", F.concat(F.lit("user-"), F.col("user_id").cast("string")))
            .join(acted, "msg_key", "left")
            .select("user_id", "name", "age", F.coalesce("n", F.lit(0)).alias("n_ratings"),
                    (F.col("total") / F.col("n")).alias("mean_rating"), F.timestamp_seconds("last").alias("last_rated"),
                    F.coalesce("actions", F.lit(0)).alias("n_actions"), "last_action"))


VISITOR_SESSIONS_SQL = f"""WITH {PARSED_LOG_CTE},
visits AS (SELECT g.host AS host, try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AS t,
                  regexp_extract_all(g.request, '\\S+')[2] AS url FROM parsed WHERE ok),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY host ORDER BY t) < INTERVAL 30 MINUTE
                          THEN 0 ELSE 1 END AS fresh FROM visits WHERE t IS NOT NULL),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY host ORDER BY t) AS session FROM marked)
SELECT host, min(t) AS session_start, max(t) AS session_end, count(*) AS requests, count(DISTINCT url) AS urls
FROM numbered GROUP BY host, session"""


def sessions_of(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of ``requests`` (host, time, url): a pause of ``gap_seconds`` or more begins a new one.

    Requests within one slot of the clock that is as long as the pause belong
    together in any case.  So only slots are put in order: however busy a host
    is, it has few of them.  Their times are found apart from the pages, which
    are many and are sent on with nothing but their number of requests.
    """
    slotted = requests.withColumn("slot", F.floor(F.unix_seconds("time") / gap_seconds))
    slots = slotted.groupBy("host", "slot").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)), F.col("first"))
    starts = (slots.select("host", "slot", "last", begins.alias("begins"))
              .select("host", "slot", "last", F.last("begins", ignorenulls=True).over(in_order).alias("session_start")))
    pages = slotted.groupBy("host", "slot", "url").agg(F.count(F.lit(1)).alias("n"))
    return pages.join(starts, ["host", "slot"]).groupBy("host", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("requests"), F.count_distinct("url").alias("urls"))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits to the web site: how long each host stayed and how much it looked at."""
    parsed = parse_access_log(read_table(spark, tables_dir, "access_log"), keep=())
    return sessions_of(parsed.where("host is not null and time is not null")
                       .select("host", "time", request_url(F.col("request")).alias("url")))


ALSO_BOUGHT_SQL = """WITH bought AS (SELECT DISTINCT customer_id, product_id FROM purchases WHERE amount > 0),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_id) AS rank FROM pairs)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other_id, customers, customers / p.n AS share,
  customers / p.n / (o.n / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM ranked r JOIN buyers p ON r.product_id = p.product_id JOIN buyers o ON r.other_id = o.product_id
WHERE rank <= 10"""


def also_bought(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its customers bought too.

    ``lift`` compares their share with that among all customers.  A purchase
    counts once for each customer and product, refunds not at all.
    """
    bought = (read_table(spark, tables_dir, "purchases").where("amount > 0")
              .select("customer_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    pairs = (bought.join(bought.withColumnRenamed("product_id", "other_id"), "customer_id")
             .where("product_id <> other_id").groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("customers")))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_id"))
    share = F.col("customers") / F.col("buyers")
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= k).join(buyers, "product_id")
            .join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
            .select("product_id", "rank", "other_id", "customers", share.alias("share"),
                    (share / (F.col("other_buyers") / everyone)).alias("lift")))
