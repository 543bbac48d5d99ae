"""Compute link counts and duplicate clusters from verified pairs, without materializing a row per pair.

Similarity joins first collapse identical items into nodes, then verify each pair of nodes in exactly one tile of
bounded size. A tile emits one row per linked node, with the number of items it links to in that tile and the root
of its local connected component. The counts are additive, and the node-to-root edges yield the same connected
components as the full set of pairs.

Dense groups need no tiles: by the triangle inequality, nodes within half the maximum distance of a common centre
are all linked to each other. Such a clique takes linear work regardless of its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    monotonically_increasing_id,
    zeroifnull,
)

from inkmeter.operators.graphs import connected_components
from inkmeter.operators.joins import skew_join
from inkmeter.storage import scratch_table

LINK_STATS_SCHEMA = "node long, links long, root long"


class LinkAccumulator:
    """Tracks link counts and a union-find forest over the rows of a tile with ``node`` and ``copies`` columns."""

    def __init__(self, tile: pa.Table):
        self.nodes = tile["node"].to_numpy()
        self.copies = tile["copies"].to_numpy()
        self.links = np.zeros(len(self.nodes), np.int64)
        self.roots = np.arange(len(self.nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the rows ``left[i]`` and ``right[i]``. No pair may be added twice, in either order."""
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        while (needs_union := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[needs_union]]
            right = self.roots[right[needs_union]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed_roots := self.roots[self.roots], self.roots
            ):
                self.roots = compressed_roots

    def table(self) -> pa.Table:
        """Return the linked nodes. Each root is its component's minimum node id, so tiles tend to agree on it."""
        min_node_ids = self.nodes.copy()
        np.minimum.at(min_node_ids, self.roots, self.nodes)
        return pa.table(
            {"node": self.nodes, "links": self.links, "root": min_node_ids[self.roots]}
        ).filter(self.links > 0)


def deduplicate_by_digest(items: DataFrame) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its row count (``copies``), minimum ``key`` and other columns.

    The result is materialized so that node ids stay stable even if executors are lost later.
    """
    first_values = [
        first(column).alias(column) for column in items.drop("key", "digest").columns
    ]
    nodes = (
        items.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("key").alias("key"), count("*").alias("copies"), *first_values)
    )
    return scratch_table(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def compute_clique_link_stats(nodes: DataFrame) -> DataFrame:
    """Return the link stats that tiles would emit for all pairs within each non-null ``clique``."""
    members = nodes.dropna(subset="clique")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("items"), F.min("node").alias("root")
    )
    link_count = (col("items") - col("copies")).alias("links")
    return skew_join(members, cliques, ["clique"]).select("node", link_count, "root")


def assign_duplicate_clusters(
    items: DataFrame, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Return each item's ``key``, ``n_links`` and ``leader`` (the minimum key in its connected component)."""
    link_stats = scratch_table(link_stats, "tallies")
    components = connected_components(
        link_stats.select(col("node").alias("source"), col("root").alias("target"))
    )
    link_counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = scratch_table(
        nodes.join(link_counts.join(components, "node"), "node", "left")
        .select(
            "digest",
            "key",
            coalesce("label", "node").alias("label"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0),
        "linked-nodes",
    )
    canonical_keys = linked_nodes.groupBy("label").agg(F.min("key").alias("leader"))
    clusters = skew_join(linked_nodes, canonical_keys, ["label"]).select(
        "digest", "n_links", "leader"
    )
    return skew_join(
        items.select("key", "digest"), clusters, ["digest"], "left"
    ).select(
        "key",
        zeroifnull("n_links").alias("n_links"),
        coalesce("leader", "key").alias("leader"),
    )
