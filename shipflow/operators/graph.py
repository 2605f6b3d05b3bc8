"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with shortcuts: every vertex starts with its own label; each round it takes
the smallest label among itself and its neighbours, and then the label that this label's own
vertex has. The shortcut halves the remaining distance, so long chains settle in a few rounds.
Each round aggregates with a partial (map-side) minimum, so a vertex with very many edges is
reduced per task before the shuffle. The label table is checkpointed every round to cut the lineage
(reliable checkpoints go to the session's checkpoint directory, so a lost executor does
not force recomputing earlier rounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex of the vertex's component.

    `vertices` has one column `vertex`; `edges` has `src` and `dst` (undirected; self loops
    and repeats are fine). Vertices are compared with their natural ordering (strings by
    code point). Runs until no label changes, which every finite graph reaches.
    """
    both_ways = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both_ways = both_ways.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    # The first round needs no join: a vertex's neighbours still carry their own names.
    labels = (
        vertices.select("vertex", F.col("vertex").alias("component"))
        .unionByName(both_ways.select(F.col("dst").alias("vertex"), F.col("src").alias("component")))
        .groupBy("vertex")
        .agg(F.min("component").alias("component"))
        .checkpoint()
    )
    while True:
        offers = both_ways.join(labels, both_ways["src"] == labels["vertex"]).select(F.col("dst").alias("vertex"), "component")
        # What a vertex's label points to by now, offered to the vertex.
        ahead = labels.select(F.col("vertex").alias("component"), F.col("component").alias("further"))
        shortcuts = labels.join(ahead, "component").select("vertex", F.col("further").alias("component"))
        updated = (
            labels.withColumn("old", F.col("component"))
            .unionByName(offers.unionByName(shortcuts), allowMissingColumns=True)
            .groupBy("vertex")
            .agg(F.min("component").alias("component"), F.min("old").alias("old"))
            .checkpoint()
        )
        labels = updated.select("vertex", "component")
        if updated.where("component <> old").isEmpty():
            return labels
