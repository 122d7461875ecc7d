"""Degree and breadth-first search over an edge DataFrame (src, dst).

The search keeps only the frontier moving: each level joins the new
frontier to the out-edges, removes vertices already reached, and writes the
reached set to the shared checkpoint folder so lineage never grows with the
number of levels.  Adaptive execution chooses each join from measured sizes
and the session's broadcast limit, and can split a hub's skewed partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import ensure_checkpoint_dir


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """In- plus out-degree per vertex; parallel edges count, a self-loop twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


@dataclass
class SearchResult:
    reached: DataFrame        # (id, distance) of every vertex reached
    target_distance: int | None


def _simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges without self-loops: neither changes a distance."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def breadth_first(edges: DataFrame, source: int, max_hops: int = 10,
                  target: int | None = None) -> SearchResult:
    """Directed hop distances from ``source`` up to ``max_hops``.

    With ``target``, the search stops at the first level that reaches it.
    A source with no edges still gets distance 0 here; callers decide
    whether it is a vertex.
    """
    spark = edges.sparkSession
    simple = _simple_edges(edges).checkpoint()
    reached = spark.range(1).select(F.lit(source).cast("bigint").alias("id"),
                                    F.lit(0).alias("distance"))
    frontier = reached.select("id")
    if target is not None and target == source:
        return SearchResult(reached, 0)
    found = None
    for level in range(1, max_hops + 1):
        step = (simple.join(frontier, simple["src"] == frontier["id"])
                .select(F.col("dst").alias("id")).distinct()
                .join(reached.select("id"), "id", "left_anti"))
        step = step.checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(
            step.select("id", F.lit(level).alias("distance"))).checkpoint()
        frontier = step
        if target is not None and step.filter(F.col("id") == target).limit(1).count():
            found = level
            break
    return SearchResult(reached, found)


def directions_into(edges: DataFrame, reached: DataFrame, target: int,
                    distance: int | None) -> int:
    """Edges u->target, parallel ones counted, with u at ``distance - 1``."""
    if distance is None or distance == 0:
        return 0
    parents = reached.filter(F.col("distance") == distance - 1).select(F.col("id").alias("src"))
    into = edges.filter(F.col("dst") == target).select("src")
    return into.join(parents, "src", "left_semi").count()


def vertices_with_default(edges: DataFrame, names: DataFrame, default: str = "Nobody") -> DataFrame:
    """Named ids plus every edge endpoint, each once; unnamed ones take ``default``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    ids = ends.unionByName(names.select("id")).distinct()
    return ids.join(names, "id", "left").select(
        "id", F.coalesce("name", F.lit(default)).alias("name"))


def join_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Send distance + 1 along each out-edge of the frontier (id, distance);
    keep the least distance per reached vertex."""
    sent = frontier.join(edges, frontier["id"] == edges["src"]).select(
        F.col("dst").alias("id"), (F.col("distance") + 1).alias("distance"))
    return sent.groupBy("id").agg(F.min("distance").alias("distance"))


def merge_adjacency(records: DataFrame) -> DataFrame:
    """Merge (id, neighbours, distance) records of one vertex: the union of
    neighbour lists (sorted) and the least distance."""
    return records.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.min("distance").alias("distance"))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, steps: int = 5) -> DataFrame:
    """``id`` and ``score`` of every vertex of ``edges`` (src, dst); the scores sum to 1.

    Parallel edges count each time.  A vertex that no edge leaves gives its
    score to all alike, which adds the same to every vertex; so the iteration
    leaves that out, and the scores are scaled to 1 in the end.  It stops when
    ``steps`` steps change no score by more than ``tolerance`` of it.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    times = edges.groupBy("src", "dst").agg(F.count("*").alias("times")).checkpoint()
    out = times.groupBy("src").agg(F.sum("times").alias("out"))
    shares = times.join(out, "src").select("src", "dst", (damping * F.col("times") / F.col("out")).alias("share")).checkpoint()
    # What each vertex gets over its edges; its score before scaling is 1 more.
    got = shares.groupBy("dst").agg(F.sum("share").alias("got")).checkpoint()
    while True:
        new = got
        for _ in range(steps):
            given = shares.join(new.withColumnRenamed("dst", "src"), "src", "left")
            new = given.groupBy("dst").agg(F.sum(F.col("share") * (1 + F.coalesce("got", F.lit(0.0)))).alias("got"))
        new = new.checkpoint()
        moved = new.join(got.withColumnRenamed("got", "before"), "dst").agg(
            F.max(F.abs(F.col("got") - F.col("before")) / (1 + F.col("got")))).first()[0]
        got = new
        if moved is None or moved <= tolerance:
            break
    vertices = times.select(F.col("src").alias("dst")).union(times.select("dst")).distinct()
    raw = vertices.join(got, "dst", "left").select(F.col("dst").alias("id"), (1 + F.coalesce("got", F.lit(0.0))).alias("raw")).checkpoint()
    total = raw.agg(F.sum("raw")).first()[0]
    return raw.select("id", (F.col("raw") / total).alias("score"))


def clustering(edges: DataFrame) -> DataFrame:
    """(id, neighbours, triangles, density): how closely each vertex's neighbours are linked.

    Links have no direction; repeated edges make one, self-loops none.  Every
    triangle is looked for from its corner of least degree only, from where few
    links lead on, so a vertex linked with very many others starts hardly any search.
    """
    links = (edges.where("src <> dst")
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint())
    degrees = (links.select(F.explode(F.array("a", "b")).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")))
    placed = (links.join(degrees.select(F.col("id").alias("a"), F.col("neighbours").alias("da")), "a")
              .join(degrees.select(F.col("id").alias("b"), F.col("neighbours").alias("db")), "b"))
    first = F.col("da") <= F.col("db")  # equal degrees go by id, and a is the smaller one
    onward = placed.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("start"),
                           F.when(first, F.col("b")).otherwise(F.col("a")).alias("a")).checkpoint()
    corners = onward.join(onward.withColumnRenamed("a", "b"), "start").where("a < b").join(links, ["a", "b"])
    triangles = (corners.select(F.explode(F.array("start", "a", "b")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    n, found = F.col("neighbours"), F.coalesce("triangles", F.lit(0))
    return degrees.join(triangles, "id", "left").select(
        "id", "neighbours", found.alias("triangles"), F.when(n > 1, found / (n * (n - 1) / 2)).alias("density"))
