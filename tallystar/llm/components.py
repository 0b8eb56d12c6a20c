"""Connected components of links that lie in a distributed table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.storage import materialise


def smallest_labels(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 and links ``u[i]``-``v[i]``: the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``, as ``(node, component)``.

    Each round points every node's larger neighbours at its smallest one, then
    its smaller neighbours likewise, until nothing changes; the table ends as
    one star per component. Rounds group by minimum only, so a node with many
    links is pre-aggregated before the shuffle, and none gathers its neighbours
    in a list. The minima are written out before they are joined back, so that
    both sides of that join come from plain shuffles and Spark can split the one
    that holds a node with very many links. Links with a null end and links of a node with itself don't
    count. Nodes without links are absent. An empty table gives an empty one.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        low = materialise(both.groupBy("a").agg(F.min("b").alias("low")), "links")
        hub = F.least("a", "low")
        joined = both.join(low, "a")
        if larger:
            return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), hub.alias("b"))
        own = low.select("a", F.col("low").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").union(own)

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = materialise(edges, "links")
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            break
        state = new
        edges = materialise(star(star(edges, True).distinct(), False).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
