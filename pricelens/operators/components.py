"""Connected components of a large graph with DataFrame joins.

Two steps alternate until the edges no longer change.  The large-star step
links every neighbour above a vertex to the least vertex around it; the
small-star step does the same for the vertex and its neighbours below it.
Both keep the components as they are, and in the end every vertex has one
edge, to the least id of its component.  Rounds grow with the logarithm of
the longest path and not with its length.

Each round is checkpointed to the shared checkpoint folder, so lineage stays
short.  Two numbers per round reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), "src").alias("least"))
    return (both.filter("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = (edges.join(least, "src").filter("dst > least")
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return moved.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex with an edge to another; component is its least id.

    ``edges`` has ``src`` and ``dst`` in either direction.
    """
    edges = (edges.filter("src != dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return roots.unionByName(roots.select(F.col("component").alias("id"), "component").distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; component is the least id in it.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction).  Edges to unknown vertices are ignored.
    """
    ids = vertices.select("id").distinct()
    known = (edges.select("src", "dst")
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return (ids.join(component_roots(known), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def star_edges(members: DataFrame, group: str, member: str = "id") -> DataFrame:
    """Edges linking every member of a group to the group's least member.

    Links the same components as all pairs within the group, with one edge
    per member instead of quadratically many.
    """
    grouped = members.filter(F.col(group).isNotNull()).select(group, member)
    hubs = grouped.groupBy(group).agg(F.min(member).alias("dst"))
    return (grouped.join(hubs, group)
            .select(F.col(member).alias("src"), "dst")
            .filter(F.col("src") != F.col("dst")))
