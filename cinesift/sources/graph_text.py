"""Graph text layouts: adjacency lines and quoted vertex names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.text import whitespace_tokens


def adjacency_edges(lines: DataFrame, column: str = "line") -> DataFrame:
    """Directed edges (src, dst) of adjacency lines 'src dst1 dst2 ...'.

    Every line counts on its own: a source spread over lines, parallel
    edges, repeated lines and self-loops all stay.  Lines with fewer than
    two tokens give no edge.
    """
    tokens = lines.select(whitespace_tokens(F.col(column)).alias("t"))
    return (tokens.filter(F.size("t") >= 2)
            .select(F.col("t")[0].cast("bigint").alias("src"),
                    F.explode(F.slice("t", 2, F.size("t") - 1)).alias("dst"))
            .select("src", F.col("dst").cast("bigint").alias("dst")))


def vertex_names(lines: DataFrame, column: str = "line",
                 max_id: int | None = None) -> DataFrame:
    """(id, name) from lines 'id "NAME"'.

    Only lines with a double quote count.  id is the trimmed text before the
    first quote and must be an integer; name runs from the first quote to
    the next one, or to the end of the line, blanks kept.  Empty names drop;
    an id with several names keeps the greatest.  ``max_id`` optionally
    bounds the ids.
    """
    line = F.col(column)
    head = F.regexp_replace(F.substring_index(line, '"', 1), r"^\s+|\s+$", "")
    rest = F.expr(f"substr(`{column}`, instr(`{column}`, '\"') + 1)")
    named = (lines.filter(line.contains('"'))
             .select(head.try_cast("bigint").alias("id"),
                     F.substring_index(rest, '"', 1).alias("name"))
             .filter(F.col("id").isNotNull() & (F.col("name") != "")))
    if max_id is not None:
        named = named.filter(F.col("id") <= max_id)
    return named.groupBy("id").agg(F.max("name").alias("name"))
