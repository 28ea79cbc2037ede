"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from playmart.llm.tasks import map_groups
from playmart.operators.joins import lookup
from playmart.storage.scratch import materialize

LINKS_PER_GROUP = 250_000


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Add a ``component`` column holding the minimum ``label`` in each node's connected component.

    ``nodes`` has one row per ``node``. Each row of ``edges`` links ``node`` to a smaller ``root``.
    """
    with_roots = lookup(nodes, _contract_to_stars(edges, edges_per_group), ["node"])
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    min_labels = with_roots.groupBy("root").agg(F.min("label").alias("component"))
    return lookup(with_roots, min_labels, ["root"], "inner").drop("root")


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest, linking each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_to_stars(edges: DataFrame, edges_per_group: int) -> DataFrame:
    """Alternate per-group contraction and path halving until the graph is a star forest.

    Edges are hash-partitioned by their larger endpoint to avoid skew on high-degree roots.
    """

    def contract(group):
        return build_spanning_stars(group["node"].to_numpy(), group["root"].to_numpy())

    while True:
        edges = materialize(edges.select("node", "root").distinct())
        n_groups = edges.count() // edges_per_group + 1
        keyed = edges.withColumn("group", pmod(xxhash64("node"), lit(n_groups)))
        edges = materialize(
            map_groups(keyed, "group", contract, "node long, root long").distinct()
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(col("node").alias("next")).agg(
            F.min("root").alias("onward")
        )
        edges = lookup(edges, parents.withColumnRenamed("next", "root"), ["root"])
        edges = edges.select("node", coalesce("onward", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("uses")
    )
    return degrees.filter((col("end") == 0) & (col("uses") > 1)).count() == 0
