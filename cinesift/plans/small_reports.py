"""Weather and purchase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.formats import temperature_line
from cinesift.functions.numeric import tenths_celsius_to_fahrenheit
from cinesift.tables import read_table


def _station_minimum(spark: SparkSession, tables_dir: str, element: str) -> DataFrame:
    """Smallest value of ``element`` per station, in tenths.  Quality flags
    are ignored; the minimum is taken on the integer tenths, so repeated
    rows and row order cannot change it."""
    obs = read_table(spark, tables_dir, "observations").select("station_id", "element", "value")
    return (obs.filter(F.col("element") == element)
            .groupBy("station_id").agg(F.min("value").alias("m")))


MIN_TEMPERATURE_SQL = """SELECT station_id, round(min(value) * 0.18 + 32, 2) AS min_temp_f
FROM observations WHERE element = 'TMIN' GROUP BY station_id"""


def min_temperature(spark: SparkSession, tables_dir: str, element: str = "TMIN") -> DataFrame:
    """Lowest daily minimum per station in Fahrenheit, two decimals."""
    return _station_minimum(spark, tables_dir, element).select(
        "station_id", F.round(tenths_celsius_to_fahrenheit(F.col("m")), 2).alias("min_temp_f"))


TEMPERATURE_REPORT_LINES_SQL = """SELECT station_id,
  station_id || ' minimum temperature: ' || printf('%.2f', min(value) * 0.18 + 32) || ' F' AS line
FROM observations WHERE element = 'TMIN' GROUP BY station_id"""


def temperature_report_lines(spark: SparkSession, tables_dir: str,
                             element: str = "TMIN") -> DataFrame:
    """One printable line per station with its lowest minimum temperature."""
    return _station_minimum(spark, tables_dir, element).select(
        "station_id",
        temperature_line(F.col("station_id"),
                         tenths_celsius_to_fahrenheit(F.col("m"))).alias("line"))


CUSTOMER_TOTALS_SQL = """SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total
FROM purchases GROUP BY customer_id ORDER BY total, customer_id"""


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal spend per customer id (text), smallest total first."""
    purchases = read_table(spark, tables_dir, "purchases").select("customer_id", "amount")
    return (purchases.groupBy("customer_id")
            .agg(F.sum("amount").cast("decimal(22,2)").alias("total"))
            .orderBy("total", "customer_id"))


STATION_EXTREMES_SQL = """SELECT station_id,
  round(min(value) FILTER (WHERE element = 'TMIN') * 0.18 + 32, 2) AS min_temp_f,
  min(obs_date) FILTER (WHERE element = 'TMIN' AND value = m.lo) AS min_date,
  round(max(value) FILTER (WHERE element = 'TMAX') * 0.18 + 32, 2) AS max_temp_f,
  min(obs_date) FILTER (WHERE element = 'TMAX' AND value = m.hi) AS max_date
FROM observations JOIN (
  SELECT station_id AS s, min(value) FILTER (WHERE element = 'TMIN') AS lo,
         max(value) FILTER (WHERE element = 'TMAX') AS hi
  FROM observations GROUP BY station_id) m ON station_id = m.s
WHERE element IN ('TMIN', 'TMAX')
GROUP BY station_id"""


def station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the lowest TMIN and highest TMAX in Fahrenheit (two
    decimals) with the first date each occurred.

    One hash aggregate: value and yyyyMMdd date are packed into one BIGINT
    (value * 10^8 + date), so ``min`` picks the lowest value and, on ties,
    the earliest date; the highest value is the minimum of the negated one.
    """
    obs = (read_table(spark, tables_dir, "observations")
           .select("station_id", "element", "value", "obs_date")
           .filter(F.col("element").isin("TMIN", "TMAX")))
    scale = F.lit(100_000_000)
    day = F.col("obs_date").try_cast("bigint")
    low = F.min(F.when(F.col("element") == "TMIN", F.col("value").cast("bigint") * scale + day))
    high = F.min(F.when(F.col("element") == "TMAX", -F.col("value").cast("bigint") * scale + day))
    agg = obs.groupBy("station_id").agg(low.alias("lo"), high.alias("hi"))

    def value(packed):
        return F.floor(packed / scale)

    def date(packed):
        return F.lpad(F.pmod(packed, scale).cast("string"), 8, "0")

    return agg.select(
        "station_id",
        F.round(tenths_celsius_to_fahrenheit(value(F.col("lo"))), 2).alias("min_temp_f"),
        F.when(F.col("lo").isNotNull(), date(F.col("lo"))).alias("min_date"),
        F.round(tenths_celsius_to_fahrenheit(-value(F.col("hi"))), 2).alias("max_temp_f"),
        F.when(F.col("hi").isNotNull(), date(F.col("hi"))).alias("max_date"))


STATION_PRECIPITATION_SQL = """SELECT station_id, substr(obs_date, 1, 6) AS month,
  sum(value) AS total_tenths_mm, max(value) AS max_daily_tenths_mm, count(*) AS days
FROM (SELECT DISTINCT station_id, obs_date, value FROM observations WHERE element = 'PRCP' AND q_flag = '') d
GROUP BY ALL"""


def station_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and largest daily precipitation (tenths of mm) per station and
    month (yyyyMM), with the number of days reported.

    A station-date has one reading, but the table holds exact repeats; each
    day is counted once by taking one value per station and date first.
    Readings that failed a quality check are left out.
    """
    obs = (read_table(spark, tables_dir, "observations")
           .select("station_id", "obs_date", "element", "value", "q_flag")
           .filter((F.col("element") == "PRCP") & (F.col("q_flag") == "")))
    daily = obs.groupBy("station_id", "obs_date").agg(F.max("value").alias("value"))
    return daily.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        F.sum("value").alias("total_tenths_mm"), F.max("value").alias("max_daily_tenths_mm"),
        F.count(F.lit(1)).alias("days"))
