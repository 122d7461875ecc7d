"""Reports over the co-appearance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.operators.graph import breadth_first, clustering, directions_into, page_rank, vertices_with_default
from cinesift.operators.graph import vertex_degrees as degrees_of
from cinesift.operators.relational import top_k
from cinesift.sources.graph_text import adjacency_edges, vertex_names
from cinesift.tables import read_table

# Default search endpoints of the co-appearance reports.
DEFAULT_SOURCE = 5306
DEFAULT_TARGET = 14
UNNAMED = "Nobody"


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency_edges(read_table(spark, tables_dir, "graph_lines"))


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertex_names(read_table(spark, tables_dir, "vertex_names"))


# Tokens of each line as a list, shared by the SQL below.
EDGES_CTE = """tokens AS (
  SELECT regexp_extract_all(line, '\\S+') AS t FROM graph_lines),
edges AS (
  SELECT CAST(t[1] AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst
  FROM (SELECT t, unnest(t[2:]) AS dst FROM tokens WHERE len(t) >= 2) e)"""

PARSE_ADJACENCY_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges"


def parse_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edge list of the adjacency lines."""
    return _edges(spark, tables_dir)


NAMES_CTE = """quoted AS (
  SELECT TRY_CAST(trim(split_part(line, '"', 1), ' \t\n\r') AS BIGINT) AS id,
         split_part(substr(line, instr(line, '"') + 1), '"', 1) AS name
  FROM vertex_names WHERE contains(line, '"')),
names AS (
  SELECT id, max(name) AS name FROM quoted
  WHERE id IS NOT NULL AND name <> '' GROUP BY id)"""

PARSE_VERTEX_NAMES_SQL = f"WITH {NAMES_CTE} SELECT id, name FROM names"


def parse_vertex_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per vertex id."""
    return _names(spark, tables_dir)


VERTEX_DEGREES_SQL = f"""WITH {EDGES_CTE}
SELECT id, count(*) AS degree FROM (
  SELECT src AS id FROM edges UNION ALL SELECT dst AS id FROM edges) ends
GROUP BY id"""


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- plus out-degree of every vertex in an edge."""
    return degrees_of(_edges(spark, tables_dir))


VERTEX_CLUSTERING_SQL = f"""WITH {EDGES_CTE},
links AS (SELECT src AS id, dst AS other FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degrees AS (SELECT id, count(*) AS neighbours FROM links GROUP BY id),
found AS (SELECT x.id, count(*) AS triangles FROM links x JOIN links y ON x.id = y.id AND x.other < y.other
          JOIN links z ON z.id = x.other AND z.other = y.other GROUP BY x.id)
SELECT id, neighbours, coalesce(triangles, 0) AS triangles,
  CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS density
FROM degrees LEFT JOIN found USING (id)"""


def vertex_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the partners of each vertex are linked: members of a team, or loose acquaintances."""
    return clustering(_edges(spark, tables_dir))


MOST_CONNECTED_SQL = f"""WITH {EDGES_CTE}, {NAMES_CTE},
degrees AS (SELECT id, count(*) AS degree FROM (
  SELECT src AS id FROM edges UNION ALL SELECT dst AS id FROM edges) ends GROUP BY id)
SELECT d.id, n.name, d.degree FROM degrees d JOIN names n ON d.id = n.id
ORDER BY d.degree DESC, d.id LIMIT 10"""


def most_connected(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k named vertices of highest degree; the name join precedes the limit."""
    named = degrees_of(_edges(spark, tables_dir)).join(_names(spark, tables_dir), "id")
    return (top_k(named, [F.desc("degree"), F.asc("id")], k)
            .select("id", "name", "degree"))


def hop_distances(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE,
                  max_hops: int = 10) -> DataFrame:
    """Directed hop distance from ``source`` to every vertex, NULL beyond
    ``max_hops`` or when unreachable; names default to 'Nobody'."""
    edges = _edges(spark, tables_dir)
    vertices = vertices_with_default(edges, _names(spark, tables_dir), UNNAMED).checkpoint()
    is_vertex = vertices.filter(F.col("id") == source).limit(1).count() > 0
    if not is_vertex:
        reached = spark.createDataFrame([], "id BIGINT, distance INT")
    else:
        reached = breadth_first(edges, source, max_hops).reached
    return (vertices.join(reached, "id", "left")
            .select("id", "name", F.col("distance").cast("int").alias("distance")))


def degrees_of_separation(spark: SparkSession, tables_dir: str,
                          source: int = DEFAULT_SOURCE, target: int = DEFAULT_TARGET,
                          max_hops: int = 10) -> DataFrame:
    """Hops from ``source`` to ``target`` and the number of edges into the
    target from the level before it."""
    edges = _edges(spark, tables_dir).checkpoint()
    if source == target:
        distance, directions = 0, 0
    else:
        result = breadth_first(edges, source, max_hops, target=target)
        distance = result.target_distance
        directions = directions_into(edges, result.reached, target, distance)
    schema = T.StructType([T.StructField("distance", T.IntegerType()),
                           T.StructField("n_directions", T.LongType(), False)])
    return spark.createDataFrame([(distance, directions)], schema)


def hop_distances_sql(source: int = DEFAULT_SOURCE, max_hops: int = 10) -> str:
    """SQL of ``hop_distances``: a depth-bounded recursive walk."""
    return f"""WITH RECURSIVE {EDGES_CTE}, {NAMES_CTE},
ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM names),
walk(id, d) AS (
  SELECT id, 0 FROM ids WHERE id = {int(source)}
  UNION
  SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.id WHERE w.d < {int(max_hops)}),
best AS (SELECT id, min(d) AS distance FROM walk GROUP BY id)
SELECT ids.id, coalesce(names.name, 'Nobody') AS name, CAST(best.distance AS INTEGER) AS distance
FROM ids LEFT JOIN names ON ids.id = names.id LEFT JOIN best ON ids.id = best.id"""


HOP_DISTANCES_SQL = hop_distances_sql()


def degrees_of_separation_sql(source: int = DEFAULT_SOURCE, target: int = DEFAULT_TARGET,
                              max_hops: int = 10) -> str:
    """SQL of ``degrees_of_separation`` built on the same recursive walk."""
    return f"""WITH RECURSIVE {EDGES_CTE},
walk(id, d) AS (
  SELECT CAST({int(source)} AS BIGINT), 0
  UNION
  SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.id WHERE w.d < {int(max_hops)}),
best AS (SELECT id, min(d) AS distance FROM walk GROUP BY id),
t AS (SELECT (SELECT distance FROM best WHERE id = {int(target)}) AS distance)
SELECT CAST(t.distance AS INTEGER) AS distance,
  CASE WHEN t.distance IS NULL OR t.distance = 0 THEN 0 ELSE
    (SELECT count(*) FROM edges e JOIN best b ON e.src = b.id
     WHERE e.dst = {int(target)} AND b.distance = t.distance - 1) END AS n_directions
FROM t"""


DEGREES_OF_SEPARATION_SQL = degrees_of_separation_sql()


def vertex_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex of the co-appearance graph with its PageRank."""
    return page_rank(_edges(spark, tables_dir))
