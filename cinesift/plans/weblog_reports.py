"""Batch reports over web-server access lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.dates import utc_hour
from cinesift.functions.envelopes import wrap_string
from cinesift.functions.weblog import parse_access_log, with_url
from cinesift.operators.relational import frequent_values
from cinesift.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log").select("file", "ingest_ts", "line")


# The combined log format as a DuckDB regular expression (RE2 syntax).
PARSED_LOG_CTE = r"""parsed AS (
  SELECT file, ingest_ts, line,
    regexp_full_match(line,
      '(\S+)\s+\S+\s+(\S+)\s+\[(.+)\]\s+"(.+)"\s+([0-9]+)\s+(\S+)\s+"(.*)"\s+"(.*)"\s*', 's') AS ok,
    regexp_extract(line,
      '^(\S+)\s+\S+\s+(\S+)\s+\[(.+)\]\s+"(.+)"\s+([0-9]+)\s+(\S+)\s+"(.*)"\s+"(.*)"\s*$',
      ['host', 'user', 'time', 'request', 'status', 'size', 'referer', 'agent'], 's') AS g
  FROM access_log)"""

ACCESS_LOG_TABLE_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT file, ingest_ts,
  CASE WHEN ok THEN g.host END AS host, CASE WHEN ok THEN g.user END AS "user",
  CASE WHEN ok THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') END AS time,
  CASE WHEN ok THEN g.request END AS request,
  CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
  CASE WHEN ok THEN TRY_CAST(g.size AS BIGINT) END AS size,
  CASE WHEN ok THEN g.referer END AS referer, CASE WHEN ok THEN g.agent END AS agent
FROM parsed"""


def access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access line with its eight parsed fields (NULL when the line
    does not parse); the same expressions parse a stream."""
    return parse_access_log(_log(spark, tables_dir))


REQUEST_URLS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT ingest_ts,
  CASE WHEN ok THEN regexp_extract_all(g.request, '\\S+')[2] END AS url
FROM parsed"""


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requested URL of every access line, NULL where there is none."""
    return with_url(_log(spark, tables_dir))


def approx_trending_urls(spark: SparkSession, tables_dir: str, phi: float = 0.01,
                         error: float = 0.001) -> DataFrame:
    """URLs taking at least ``phi`` of all requests, with approximate counts
    at most ``error`` * N from the truth; none takes less than ``phi - error``."""
    return frequent_values(with_url(_log(spark, tables_dir), keep=()), "url", phi, error)


WRAP_ENVELOPES_SQL = """SELECT json_object('schema', json_object('type', 'string',
  'optional', false), 'payload', line) AS value FROM access_log"""


def wrap_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each access line as a schema-and-payload JSON envelope."""
    return _log(spark, tables_dir).select(wrap_string(F.col("line")).alias("value"))


STATUS_BY_HOUR_SQL = f"""WITH {PARSED_LOG_CTE},
typed AS (SELECT CASE WHEN ok THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') END AS t,
                 CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status FROM parsed)
SELECT date_trunc('hour', t) AS hour, status, count(*) AS n
FROM typed WHERE t IS NOT NULL AND status IS NOT NULL GROUP BY ALL"""


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP status per hour of the logged time (UTC)."""
    parsed = parse_access_log(_log(spark, tables_dir), keep=())
    return (parsed.filter(F.col("time").isNotNull() & F.col("status").isNotNull())
            .groupBy(utc_hour(F.col("time")).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("n")))
