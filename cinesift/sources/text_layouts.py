"""Headerless text layouts read with declared schemas.

Every scan reads lines with ``spark.read.text`` (one row per line, blank
lines kept, bytes passed through unchanged) and types the fields with
column expressions, so a bad field is handled per ``on_error``: 'fail'
stops the job with the offending field, 'null' turns it into NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinesift.functions.text import repair_utf8, whitespace_tokens


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), blank lines kept."""
    return spark.read.text(path)


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _typed(fields: Column, schema: StructType, on_error: str, what: str) -> list[Column]:
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    out = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        value = raw.try_cast(field.dataType)
        if on_error == "fail":
            message = F.concat(F.lit(f"{what}: field {i + 1} ({field.name}) is not a "
                                     f"{field.dataType.simpleString()}: "),
                               F.coalesce(raw, F.lit("<missing>")))
            value = F.when(value.isNull(), F.raise_error(message)).otherwise(value)
        out.append(value.alias(field.name))
    return out


def scan_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   on_error: str = "fail") -> DataFrame:
    """Headerless files whose fields are separated by the literal ``sep``
    (one or more characters), no quoting; fields beyond the schema are
    ignored."""
    struct = _schema(schema)
    fields = F.split(F.col("value"), re.escape(sep), -1)
    return spark.read.text(path).select(*_typed(fields, struct, on_error, "delimited line"))


def scan_whitespace(spark: SparkSession, path: str, schema: StructType | str,
                    on_error: str = "fail") -> DataFrame:
    """Files whose fields are runs of non-whitespace; blank lines give no row."""
    struct = _schema(schema)
    tokens = whitespace_tokens(F.col("value"))
    lines = spark.read.text(path).select(tokens.alias("t")).filter(F.size("t") > 0)
    return lines.select(*_typed(F.col("t"), struct, on_error, "whitespace line"))


def scan_titles(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """(item_id, title) of catalogue lines 'id|title|...'.

    Each maximal ill-formed UTF-8 byte run becomes one U+FFFD; lines with
    fewer than two fields are skipped.
    """
    fields = F.split(repair_utf8(F.col("value")), re.escape(sep), -1)
    lines = spark.read.text(path).select(fields.alias("f")).filter(F.size("f") >= 2)
    return lines.select(F.get("f", 0).cast("bigint").alias("item_id"),
                        F.get("f", 1).alias("title"))


def scan_labeled_points(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """(label, x) doubles from lines 'label,x'."""
    return scan_delimited(spark, path, ",", "label DOUBLE, x DOUBLE", on_error)


def scan_multichar(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = "::", on_error: str = "fail") -> DataFrame:
    """Files whose fields are separated by a multi-character literal."""
    return scan_delimited(spark, path, sep, schema, on_error)
