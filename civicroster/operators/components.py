"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-ranked node among itself and its neighbours, under
a pseudo-random ranking. A new ranking shrinks the graph by a constant fraction regardless of its
topology, so even a long chain takes O(log n) iterations, each cheaper than the last.

Each ranking is used for two iterations. The first relabels a hub as its lowest-ranked neighbour,
so the second merges all its other neighbours into it, regardless of its degree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.operators.joins import skew_join
from civicroster.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node id) and the component ``size``.

    ``edges`` is a two-column edge list. Nodes must not be null, and self-loops are ignored.
    """
    merge_maps = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges), "edges")
    while edge_count or not merge_maps:
        merge_map = materialize(
            _merge_targets(edges, seed=len(merge_maps) // 2), "merges"
        )
        merge_maps.append(merge_map)
        for endpoint in ("a", "b"):
            relabeled = skew_join(
                edges, merge_map.withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("into", endpoint)
        edges, edge_count = materialize_with_count(_normalize_edges(edges), "edges")

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = skew_join(merge_map, labels.toDF("into", "final"), "into", "left")
        labels = resolved.select("node", F.coalesce("final", "into").alias("into"))
    labels = materialize(labels, "labels")
    components = labels.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "into").drop("into")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("first")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("into"))
