"""Block-partitioned weighted graphs, for algorithms that make many passes over every edge.

Per-row shuffle overhead is several times the size of the few integers in an edge. Nodes are therefore hashed into
a number of blocks that scales with the graph, and everything one block sends to another is packed into one row as
a compressed integer matrix. Each operation groups by block and aggregates within the block using NumPy.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod
from pyspark.sql.types import StructType

from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.storage import scratch_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Controls partitioning only; it does not affect the result.
LINKS_PER_BLOCK = 125_000

_GRAPH_COLUMNS = ["total", "blocks"]
_BLOCK_PAYLOAD_SCHEMA = "block long, cells binary"


def _serialize_columns(columns: Sequence[np.ndarray]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch({str(i): column for i, column in enumerate(columns)})
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(table: pa.Table) -> list[np.ndarray]:
    chunks = (
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in table["cells"]
    )
    return [column.to_numpy() for column in pa.concat_tables(chunks).columns]


def _find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal sorted ``keys``, and the run index of every entry."""
    is_run_start = np.r_[True, np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _sum_by_pair(
    first_key: np.ndarray, second_key: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Group by both keys and return the sorted distinct key pairs with their sums of ``values``."""
    order = np.lexsort((second_key, first_key))
    starts, _ = _find_key_runs(first_key[order], second_key[order])
    return [
        first_key[order[starts]],
        second_key[order[starts]],
        *(np.add.reduceat(value[order], starts) for value in values),
    ]


def _build_block_payloads(
    table: pa.Table, nodes: np.ndarray, *other_columns: np.ndarray
) -> dict[str, list]:
    """Hash-partition entries by ``nodes`` and serialise one payload per destination block."""
    node_hashes = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
        32
    )
    block_ids = node_hashes.astype(np.int64) % table["blocks"][0].as_py()
    order = np.argsort(block_ids, kind="stable")
    starts, _ = _find_key_runs(block_ids[order])
    payloads = [
        _serialize_columns([column[indices] for column in (nodes, *other_columns)])
        for indices in np.split(order, starts[1:])
    ]
    return {"block": block_ids[order[starts]].tolist(), "cells": payloads}


def _apply_per_block(
    func: Callable, output_ddl: str, graph_keys: Sequence[str], *inputs: DataFrame
) -> DataFrame:
    """Apply ``func`` to each block of one or two ``inputs``, returning graph-level and ``output_ddl`` columns."""
    graph_schema = inputs[0].select(*graph_keys, *_GRAPH_COLUMNS).schema

    def process_block(*tables: pa.Table) -> pa.Table:
        result = pa.table(func(*tables))
        graph_columns = [
            pa.repeat(tables[0][name][0], len(result)) for name in graph_schema.names
        ]
        return pa.table(
            [*graph_columns, *result.columns],
            [*graph_schema.names, *result.column_names],
        )

    schema = StructType([*graph_schema, *StructType.fromDDL(output_ddl)])
    grouped, *other_grouped = (df.groupBy(*graph_keys, "block") for df in inputs)
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda left, right: process_block(left, right), schema
        )
    return grouped.applyInArrow(lambda table: process_block(table), schema)


def partition_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Route undirected ``edges`` between integer nodes to the blocks of both endpoints."""

    def route_edges(table: pa.Table) -> dict[str, list]:
        source, target, weight = (
            table[name].to_numpy().astype(np.int64)
            for name in ("source", "target", "weight")
        )
        return _build_block_payloads(
            table,
            *_sum_by_pair(
                np.r_[source, target], np.r_[target, source], np.r_[weight, weight]
            ),
        )

    total_degree = 2 * F.sum("weight")
    num_blocks = ceil(count("*") / LINKS_PER_BLOCK)
    graph_stats = (
        edges.groupBy(*graph_keys)
        .agg(total_degree, num_blocks)
        .toDF(*graph_keys, *_GRAPH_COLUMNS)
    )
    edges_with_stats = skew_join(
        edges, broadcast_if_small(scratch_table(graph_stats, "graphs")), graph_keys
    )
    return _apply_per_block(
        route_edges,
        _BLOCK_PAYLOAD_SCHEMA,
        graph_keys,
        edges_with_stats.withColumn(
            "block", pmod(F.hash("source", "target"), "blocks")
        ),
    )


def build_adjacency_blocks(
    partitioned_edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Materialise one row per block, holding its sorted ``nodes`` and their outgoing edges.

    Every node gets a self-loop, with zero weight if it had none, so that its own community is always a candidate.
    """

    def build_block(table: pa.Table) -> dict[str, list]:
        source, target, weight = _deserialize_columns(table)
        nodes = np.unique(source)
        edges = _sum_by_pair(
            np.r_[source, nodes],
            np.r_[target, nodes],
            np.r_[weight, np.zeros_like(nodes)],
        )
        return {
            "block": [table["block"][0].as_py()],
            "cells": [_serialize_columns(edges)],
            "nodes": [nodes],
        }

    return scratch_table(
        _apply_per_block(
            build_block,
            f"{_BLOCK_PAYLOAD_SCHEMA}, nodes array<long>",
            graph_keys,
            partitioned_edges,
        ),
        "ties",
    )


def compute_community_weights(
    adjacency: DataFrame, labels: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Compute the edge weight between each node and each adjacent community, routed to the node's block.

    ``labels`` has one row per block, with a ``labels`` array aligned to the block's nodes. Each result entry holds
    a node, a community label, the weight between them, 1 if it is the node's own community, the node's self-loop
    weight in that case, and the community's volume.
    """

    def label_sources(
        adjacency_block: pa.Table, label_block: pa.Table
    ) -> dict[str, list]:
        source, target, weight = _deserialize_columns(adjacency_block)
        label = label_block["labels"][0].values.to_numpy()[_find_key_runs(source)[1]]
        is_self_loop = (source == target).astype(np.int64)
        return _build_block_payloads(
            adjacency_block,
            *_sum_by_pair(label, target, weight, is_self_loop, weight * is_self_loop),
        )

    def add_volumes(table: pa.Table) -> dict[str, list]:
        label, node, weight, is_member, self_loop_weight = _sum_by_pair(
            *_deserialize_columns(table)
        )
        starts, community_index = _find_key_runs(label)
        return _build_block_payloads(
            table,
            node,
            label,
            weight,
            is_member,
            self_loop_weight,
            np.add.reduceat(weight, starts)[community_index],
        )

    label_blocks = labels.select(
        *(col(name).alias(name) for name in (*graph_keys, "block", "labels"))
    )
    weights_by_label = _apply_per_block(
        label_sources,
        _BLOCK_PAYLOAD_SCHEMA,
        graph_keys,
        adjacency.drop("nodes"),
        label_blocks,
    )
    return _apply_per_block(
        add_volumes, _BLOCK_PAYLOAD_SCHEMA, graph_keys, weights_by_label
    )


def select_best_communities(
    community_weights: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Select the community with the highest modularity gain for each node.

    Returns each block's ``nodes`` with their current ``labels`` and ``best`` labels, and the block's total
    ``degree``, ``fit`` (unnormalised modularity) and ``gain`` (unnormalised potential modularity gain).
    Ties are broken in favour of the node's current community, then the greatest label.
    """

    def select_best(table: pa.Table) -> dict[str, list]:
        node, label, weight, is_member, self_loop_weight, volume = _sum_by_pair(
            *_deserialize_columns(table)
        )
        (starts, node_index), is_member = _find_key_runs(node), is_member > 0
        degree = np.add.reduceat(weight, starts)[node_index]
        degree_fraction = degree / table["total"][0].as_py()
        modularity_term = weight - degree_fraction * volume
        score = np.where(
            is_member,
            modularity_term - self_loop_weight + degree_fraction * degree,
            modularity_term,
        )
        best_score = np.maximum.reduceat(score, starts)
        best_label = np.maximum.reduceat(
            np.where(score == best_score[node_index], label, label.min()), starts
        )
        return {
            "block": [table["block"][0].as_py()],
            "nodes": [node[starts]],
            "labels": [label[is_member]],
            "best": [
                np.where(score[is_member] == best_score, label[is_member], best_label)
            ],
            "degree": [weight.sum()],
            "fit": [modularity_term[is_member].sum()],
            "gain": [2 * (best_score - score[is_member]).sum()],
        }

    array_fields = "nodes array<long>, labels array<long>, best array<long>"
    return _apply_per_block(
        select_best,
        f"block long, {array_fields}, degree long, fit double, gain double",
        graph_keys,
        community_weights,
    )


def contract_graph(
    community_weights: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Contract each community to one node and return the edges, partitioned as by :func:`partition_edges`."""

    def label_nodes(table: pa.Table) -> dict[str, list]:
        node, label, weight, is_member = _sum_by_pair(*_deserialize_columns(table)[:4])
        return _build_block_payloads(
            table,
            *_sum_by_pair(label[is_member > 0][_find_key_runs(node)[1]], label, weight),
        )

    return _apply_per_block(
        label_nodes, _BLOCK_PAYLOAD_SCHEMA, graph_keys, community_weights
    )
