"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import lookup_join
from tidemark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component. Roots are omitted.

    In each iteration, every node takes its smallest neighbour as its parent, and each edge is rewired to the parents of
    its endpoints (Liu and Tarjan, 2019). Path lengths halve per iteration, and adjacency lists are never collected.
    """
    id_cols = edges.columns
    edges = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).where("node > root")
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        grandparents = parents.toDF("root", "next_root")
        joined = lookup_join(
            lookup_join(edges, parents, "node"), grandparents, "root", "left"
        )
        if joined.where("root != parent OR next_root IS NOT NULL").isEmpty():
            return parents.toDF("node", "root")
        new_endpoints = F.expr("if(root = parent, node, parent)"), F.coalesce(
            "next_root", "root"
        )
        edges = joined.select(
            F.greatest(*new_endpoints).alias("node"),
            F.least(*new_endpoints).alias("root"),
        ).where("node > root")
        edges = materialize(edges.distinct())
