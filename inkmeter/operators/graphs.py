"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are checkpointed to shared storage, so losing an executor recomputes at most one step.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from inkmeter.operators.joins import skew_join
from inkmeter.operators.ties import (
    select_best_communities,
    compute_community_weights,
    contract_graph,
    partition_edges,
    build_adjacency_blocks,
)
from inkmeter.storage import scratch_table

STEPS_PER_CHECKPOINT = 5

# Community detection has converged once a level improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.001
# A level ends at the first iteration whose gain is below this fraction of the level's cumulative gain.
STALL_THRESHOLD = 0.08


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source`` to ``target`` edge in both directions."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = edges.drop("source", "target").columns
    return edges.select(
        *other_cols, inline(array(struct("source", "target"), reversed_edge))
    )


def propagate(
    values: DataFrame, terms: DataFrame, graph_keys: Sequence[str], steps: int
) -> DataFrame:
    """Synchronously update each ``node``'s ``value``, ``steps`` times. ``graph_keys`` identify independent graphs.

    A node's new value is the sum of ``weight * value(source) + constant`` over the ``terms`` that have it as
    their ``target``. Every node must be the target of at least one term.
    """
    terms = scratch_table(terms.withColumnRenamed("source", "node"), "terms")
    new_value = F.sum(col("weight") * col("value") + col("constant")).alias("value")
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            values = scratch_table(values, "values")
        values = (
            skew_join(terms, values, [*graph_keys, "node"])
            .groupBy(*graph_keys, col("target").alias("node"))
            .agg(new_value)
        )
    return values


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select(
            *graph_keys, col("node").alias(endpoint), "label"
        )
        edges = (
            skew_join(edges, endpoint_labels, [*graph_keys, endpoint])
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return edges


def _compose_labels(
    levels: Sequence[DataFrame], graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each first-level node to its final label. The labels of one level are the nodes of the next."""
    labels = levels[-1].select(*graph_keys, "node", "label")
    for level in reversed(levels[:-1]):
        final_labels = labels.select(
            *graph_keys, col("node").alias("label"), col("label").alias("final")
        )
        joined = skew_join(level, final_labels, [*graph_keys, "label"], "left")
        labels = joined.select(
            *graph_keys, "node", coalesce("final", "label").alias("label")
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` that has an edge, regardless of graph diameter.

    In each iteration, every node picks the lowest-ranked of itself and its neighbours, and the graph is contracted
    to the picked nodes. Ranks are re-randomised each iteration, which shrinks any graph geometrically (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The first iteration uses the natural
    order, so that stars centred on their minimum node collapse immediately.
    """

    def sort_key(endpoint: str, iteration: int) -> Column:
        rank = xxhash64(endpoint, lit(iteration)) if iteration else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    levels = []
    edges = scratch_table(edges.select("source", "target").distinct(), "links")
    for iteration in count():
        representative = F.min(
            least(sort_key("source", iteration), sort_key("target", iteration))
        )
        labels = (
            symmetrize_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(representative["node"].alias("label"))
        )
        levels.append(scratch_table(labels, "labels"))
        contracted_edges = _relabel_edges(edges, levels[-1]).filter(
            col("source") != col("target")
        )
        edges = scratch_table(contracted_edges.distinct(), "links")
        if edges.isEmpty():
            return _compose_labels(levels)


class _CommunityAssignment(NamedTuple):
    """An assignment of nodes to communities and its quality.

    Attributes:
        nodes: Node blocks with their current ``labels`` and ``best`` candidate labels.
        modularity: Modularity of the current labels.
        promise: Potential modularity gain, summed over all moves as if each were applied in isolation.
    """

    nodes: DataFrame
    modularity: float
    promise: float


def _evaluate_communities(
    adjacency: DataFrame, labels: DataFrame, graph_keys: Sequence[str]
) -> _CommunityAssignment:
    """Score each node's current and neighbouring communities. Graphs contribute in proportion to their weight."""
    nodes = scratch_table(
        select_best_communities(
            compute_community_weights(adjacency, labels, graph_keys), graph_keys
        ),
        "labels",
    )
    totals = (
        zeroifnull(F.round(try_divide(F.sum(metric), F.sum("degree")), 9))
        for metric in ("fit", "gain")
    )
    return _CommunityAssignment(nodes, *nodes.agg(*totals).first())


def _move_nodes(
    adjacency: DataFrame, graph_keys: Sequence[str], level: int
) -> tuple[DataFrame, float]:
    """Run Louvain local moving from singleton communities until it stalls. Return the labels and modularity gain.

    Simultaneous moves can swap labels or oscillate, so each iteration moves a random half of the nodes. An
    iteration with no gain is rolled back; if nothing has been gained yet, it is retried with a smaller sample.
    """

    def apply_sampled_moves(iteration: int, sample_modulus: int) -> Column:
        def next_label(node: Column, index: Column) -> Column:
            is_sampled = (
                pmod(xxhash64(node, lit(level), lit(iteration)), lit(sample_modulus))
                == 0
            )
            return when(is_sampled, get("best", index)).otherwise(get("labels", index))

        return transform("nodes", next_label)

    initial = current = _evaluate_communities(
        adjacency, adjacency.withColumn("labels", col("nodes")), graph_keys
    )
    for iteration in count():
        if current.promise < MIN_MODULARITY_GAIN:
            break
        sample_modulus = 2 + iteration if current is initial else 2
        candidate = _evaluate_communities(
            adjacency,
            current.nodes.withColumn(
                "labels", apply_sampled_moves(iteration, sample_modulus)
            ),
            graph_keys,
        )
        gain = candidate.modularity - current.modularity
        current = candidate if gain > 0 else current
        if current is not initial and gain < STALL_THRESHOLD * (
            current.modularity - initial.modularity
        ):
            break
    return current.nodes, current.modularity - initial.modularity


def _find_communities_by_hash(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Run :func:`find_communities` on non-integer node ids by hashing them and mapping the results back."""
    id_lookup = symmetrize_edges(edges).select(
        xxhash64("source").alias("node"), col("source").alias("label")
    )
    hashed_labels = find_communities(
        edges.withColumns(
            {endpoint: xxhash64(endpoint) for endpoint in ("source", "target")}
        ),
        graph_keys,
    )
    labels = _relabel_edges(
        hashed_labels.toDF(*graph_keys, "source", "target"),
        scratch_table(id_lookup.distinct(), "nodes"),
    )
    return labels.select(
        *graph_keys, col("source").alias("node"), col("target").alias("label")
    )


def find_communities(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return a community ``label`` for each ``node`` with an edge, in undirected graphs with integer ``weight``.

    Implements the Louvain method (Blondel et al., 2008) with parallel moves. Local moving alternates with
    contracting each community to a single node until modularity stops improving. The result is deterministic.
    """
    edges = scratch_table(
        edges.select(*graph_keys, "source", "target", "weight").dropna(), "links"
    )
    if not isinstance(edges.schema["source"].dataType, IntegralType):
        return _find_communities_by_hash(edges, graph_keys)
    partitioned_edges = partition_edges(edges, graph_keys)
    levels = []
    while True:
        adjacency = build_adjacency_blocks(partitioned_edges, graph_keys)
        label_blocks, gain = _move_nodes(adjacency, graph_keys, len(levels))
        levels.append(
            label_blocks.select(
                *graph_keys, inline(arrays_zip("nodes", "labels"))
            ).toDF(*graph_keys, "node", "label")
        )
        if gain < MIN_MODULARITY_GAIN:
            return _compose_labels(levels, graph_keys)
        partitioned_edges = contract_graph(
            compute_community_weights(adjacency, label_blocks, graph_keys), graph_keys
        )
