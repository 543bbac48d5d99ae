"""A similarity self-join of texts on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute a MinHash sketch of every text in one pass. Texts with identical n-gram sets collapse into one node.
2. Shuffle nodes by band hash. Nodes that share a bucket are candidate pairs.
3. Group candidates (the ``crowd`` column) by anchor, the node that leads most of their bucket neighbours, and
   partition each group into cells of bounded size. Each node is replicated to the cells of every group it shares
   a bucket with, so a candidate pair is compared in exactly one tile (a pair of cells), however many bands
   matched. Buckets are never truncated and pairs are never materialized as rows.
4. Verify each tile's pairs on their full n-gram sets with a matrix product.

Two exact bounds, also computed on the full sets, avoid quadratic work in large buckets. A bucket that is large
because of a common passage is split on its members' rarest n-grams (prefix filtering), and texts close to their
group's consensus n-gram set form a clique that needs no pairwise verification.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from inkmeter.llm.batches import (
    Words,
    list_array,
    map_column,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
)
from inkmeter.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    compute_clique_link_stats,
    deduplicate_by_digest,
    assign_duplicate_clusters,
)
from inkmeter.llm.rows import join_decisions, null_to_empty, row_key, pack_row
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.operators.ordered import top_n_per_group
from inkmeter.storage import scratch_table

# Approximate maximum number of n-grams per cell, so cells of long texts have fewer nodes.
NGRAMS_PER_CELL = 1 << 20
# Number of shared n-grams per chunk of a tile's matrix product.
PRODUCT_WIDTH = 4096
# Members sampled to compute a group's consensus. Any centre gives the same links; a good one prunes more work.
CONSENSUS_SAMPLE_SIZE = 15
# Safety margin around the threshold, so that floating-point rounding cannot invalidate the bounds.
EPSILON = 1e-9


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH ``(bands, rows)`` that achieves ``recall`` for a pair exactly at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def hash_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit n-gram hashes. A text of fewer than ``n`` words is one n-gram."""
    words = Words.of(texts)
    # Pad after each text so that n-grams do not cross text boundaries.
    starts = words.offsets + n * np.arange(len(words.offsets))
    padded_hashes = np.zeros(starts[-1] + n, np.uint64)
    padded_hashes[
        np.arange(len(words.codes)) + n * offsets_to_segment_ids(words.offsets)
    ] = words.hashes()
    ngrams = np.zeros(starts[-1], np.uint64)
    for position in range(n):
        ngrams = mix64(ngrams + padded_hashes[position : position + len(ngrams)])

    ngram_sets = []
    for start, length in zip(starts.tolist(), np.diff(words.offsets).tolist()):
        sorted_hashes = np.sort(
            ngrams[start : start + max(length - n + 1, min(length, 1))]
        )
        ngram_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return ngram_sets


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``values``. The diagonal is not valid."""
    order = np.argsort(values)
    values = values[order]
    set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[order]
    equals_previous = np.concatenate([[False], values[1:] == values[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)))
    for first_column in range(0, columns.max(initial=-1) + 1, PRODUCT_WIDTH):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + PRODUCT_WIDTH]
        )
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_shared_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Keep entries of multi-node buckets, adding the bucket's size (``members``) and minimum node (``leader``)."""
    bucket_entries = bucket_entries.select("node", "bucket")
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    return scratch_table(
        skew_join(bucket_entries, bucket_stats.filter(col("members") > 1), ["bucket"]),
        "shared-buckets",
    )


def _with_ngrams(nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each node's ``ngrams``. The n-gram sets are not shuffled if ``nodes`` is small enough to broadcast."""
    return join_decisions(candidates.select("node", "ngrams"), nodes, key="node")


def _explode_ngrams(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", explode("ngrams").alias("ngram"))


def _count_ngram_frequencies(nodes: DataFrame) -> DataFrame:
    """Return each shared ``ngram`` with its document frequency (``holders``) and minimum node (``bucket``).

    Frequencies are rounded up to a power of two. The n-grams unique to one node are aggregated into a single row
    with their ``count`` and a null ``ngram``.
    """
    doc_frequency = F.pow(2, ceil(log2(count("*")))).cast("long")
    frequencies = (
        _explode_ngrams(nodes)
        .groupBy("ngram")
        .agg(doc_frequency.alias("holders"), F.min("node").alias("bucket"))
    )
    shared_ngram = when(col("holders") > 1, col("ngram")).alias("ngram")
    return scratch_table(
        frequencies.groupBy(shared_ngram, "holders", "bucket").count(), "ngram-census"
    )


def _select_anchors(bucket_entries: DataFrame) -> DataFrame:
    """Select as each node's ``anchor`` the ``leader`` with the largest total member count across the node's buckets."""
    leader_totals = (
        bucket_entries.repartition("node")
        .groupBy("node", "leader")
        .agg(F.sum("members").alias("members"))
    )
    return leader_totals.groupBy("node").agg(
        F.min(struct(-col("members"), "leader"))["leader"].alias("anchor")
    )


def _cell_id(group: Column, cell_index: Column) -> Column:
    return xxhash64(group["anchor"], group["is_clique"], cell_index)


def _replicate_to_cells(
    bucket_entries: DataFrame, assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Replicate each node and its n-grams once per target cell (``visited``). Clique members skip their own clique."""
    group = col("crowd")
    target_group = col("host")
    assignments = broadcast_if_small(assignments)
    bucket_groups = (
        bucket_entries.join(assignments, "node")
        .groupBy("bucket")
        .agg(sort_array(collect_set(group)).alias("hosts"))
    )
    target_groups = array_distinct(flatten(collect_set("hosts"))).alias("hosts")
    node_targets = (
        skew_join(bucket_entries, bucket_groups, ["bucket"])
        .groupBy("node")
        .agg(target_groups)
        .join(assignments, "node")
    )
    return (
        _with_ngrams(node_targets, candidates)
        .withColumn("host", explode("hosts"))
        .filter((target_group != group) | ~group["is_clique"])
        .withColumn("number", explode(sequence(lit(0), target_group["cells"] - 1)))
        .select(
            "node",
            "copies",
            "cell",
            "ngrams",
            _cell_id(target_group, col("number")).alias("visited"),
        )
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Words are split on whitespace and lowercased, and texts are never truncated. There are no false positives. A
    pair exactly at the threshold is found with probability ``recall``, and more similar pairs almost certainly.
    Exact duplicates and repeated rows are linked to each other. Null, empty and blank texts are never linked.
    Null ids sort last, empty input produces no rows, and other columns are ignored. ``cell_nodes`` only bounds
    the work per task.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    cell_nodes: int = 256
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``class_id`` (its cluster's minimum id), ``n_links`` and ``kept`` (is canonical)."""
        return self._classes(self._keyed(docs)).select(
            col("key.id").alias(self.id_column),
            col("leader.id").alias("class_id"),
            "n_links",
            (col("key") == col("leader")).alias("kept"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping exactly one row per cluster (the smallest id) with all its columns."""
        keyed_df = self._keyed(docs)
        linked_df = scratch_table(
            self._classes(keyed_df).filter(col("n_links") > 0).distinct(), "linked"
        )
        singleton_df = join_decisions(keyed_df, linked_df.select("key"), "left_anti")
        canonical_df = join_decisions(
            keyed_df,
            linked_df.filter(col("key") == col("leader")).select("key"),
            "left_semi",
        )
        return singleton_df.select("row.*").union(
            canonical_df.dropDuplicates(["key"]).select("row.*")
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        text = null_to_empty(self.text_column)
        return docs.select(
            pack_row(), row_key(self.id_column, text), text.alias("text")
        )

    def _classes(self, keyed_df: DataFrame) -> DataFrame:
        texts = keyed_df.select("key", "text")
        sketches = scratch_table(self._sketches(texts), "sketches")
        nodes = deduplicate_by_digest(sketches)
        bucket_entries = _find_shared_buckets(
            nodes.withColumn("bucket", explode("buckets"))
        )
        candidate_keys = nodes.select("key", "node", "copies", "size").join(
            bucket_entries.select("node").distinct(), "node"
        )
        candidates = (
            join_decisions(texts, candidate_keys).dropDuplicates(["node"]).drop("key")
        )
        candidates = scratch_table(
            map_column(candidates, "text", self._ngram_lists, "ngrams array<long>"),
            "ngrams",
        )

        bucket_entries = self._split_large_buckets(bucket_entries, candidates)
        assignments = scratch_table(self._homes(bucket_entries, candidates), "cells")
        tile_stats = (
            _replicate_to_cells(bucket_entries, assignments, candidates)
            .withColumns(
                {"low": least("cell", "visited"), "high": greatest("cell", "visited")}
            )
            .groupBy("low", "high")
            .applyInArrow(lambda tile: self._verify(tile), LINK_STATS_SCHEMA)
        )
        clique_stats = compute_clique_link_stats(
            assignments.withColumn(
                "clique", when(col("crowd.is_clique"), col("crowd.anchor"))
            )
        )
        return assign_duplicate_clusters(
            sketches, nodes, tile_stats.union(clique_stats)
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each text's n-gram count (``size``), n-gram set ``digest`` (null if empty) and LSH ``buckets``."""
        num_bands, rows_per_band = choose_bands(
            self.threshold, self.recall, self.max_hashes
        )
        # The n-gram hashes are already uniformly distributed, so an odd multiplier is a sufficient permutation.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(num_bands, rows_per_band), dtype=np.uint32
            )
            | 1
        )

        def sketch_batch(batch: pa.Array) -> list:
            ngram_sets = hash_ngram_sets(batch, self.n)
            sizes = np.array([len(ngrams) for ngrams in ngram_sets], np.int64)
            starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
            hashes = np.concatenate(ngram_sets).astype(np.uint32) | 1
            signatures = np.zeros(
                (rows_per_band, len(ngram_sets), num_bands), np.uint64
            )
            for (band, row), multiplier in np.ndenumerate(multipliers):
                signatures[row, sizes > 0, band] = np.minimum.reduceat(
                    hashes * multiplier, starts
                )
            buckets = mix64(np.arange(num_bands, dtype=np.uint64))
            for min_hashes in signatures:
                buckets = mix64(buckets + min_hashes)
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None
                    for ngrams in ngram_sets
                ],
                pa.binary(),
            )
            return [
                digests,
                sizes,
                list_array(
                    num_bands * np.arange(len(ngram_sets) + 1),
                    buckets.ravel().view(np.int64),
                ),
            ]

        return map_column(
            texts, "text", sketch_batch, "digest binary, size long, buckets array<long>"
        )

    def _rare_buckets(self, members: DataFrame) -> DataFrame:
        """Return a ``bucket`` and its frequency (``holders``) for the rarest n-grams of each ``node``.

        This prefix contains more n-grams than a matching node can lack, so the prefixes of two linked nodes both
        include the rarest n-gram they share (prefix filtering; Chaudhuri et al., 2006).
        """
        prefix_fraction = 1 - self.threshold + EPSILON
        sort_columns = ["holders", "bucket"]
        frequencies = broadcast_if_small(_count_ngram_frequencies(members))
        unique_counts = frequencies.filter(col("holders") == 1).select(
            col("bucket").alias("node"), *sort_columns, "count"
        )
        unpruned_nodes = members.join(unique_counts, "node", "left").filter(
            zeroifnull("count") <= prefix_fraction * size("ngrams")
        )
        shared_counts = (
            skew_join(_explode_ngrams(unpruned_nodes), frequencies, ["ngram"])
            .groupBy("node", *sort_columns)
            .count()
        )
        node_window = Window.partitionBy("node")
        preceding_count = F.sum("count").over(node_window.orderBy(*sort_columns)) - col(
            "count"
        )
        ranked = shared_counts.union(unique_counts).withColumn(
            "taken",
            preceding_count <= prefix_fraction * F.sum("count").over(node_window),
        )
        prefix_buckets = (
            ranked.filter("taken")
            .groupBy("node", "bucket")
            .agg(F.max("holders").alias("holders"))
        )
        return scratch_table(prefix_buckets, "rare-buckets")

    def _split_large_buckets(
        self, bucket_entries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Move a node from a large bucket to its prefix buckets if they hold fewer nodes. No matches are lost."""
        is_large = col("members") > self.cell_nodes
        if (large_entries := bucket_entries.filter(is_large)).isEmpty():
            return bucket_entries
        prefix_buckets = self._rare_buckets(
            scratch_table(
                _with_ngrams(large_entries.select("node").distinct(), candidates),
                "members",
            )
        )
        large_entries = large_entries.join(
            prefix_buckets.groupBy("node").agg(F.sum("holders").alias("reach")), "node"
        )
        should_move = col("reach") < col("members")
        shared_entries = prefix_buckets.filter(col("holders") > 1)
        target_buckets = (
            shared_entries.join(large_entries.filter(should_move), "node", "left_semi")
            .select("bucket")
            .distinct()
        )
        split_entries = large_entries.filter(~should_move).unionByName(
            skew_join(shared_entries, target_buckets, ["bucket"]),
            allowMissingColumns=True,
        )
        return bucket_entries.filter(~is_large).unionByName(
            _find_shared_buckets(split_entries)
        )

    def _with_cells(self, nodes: DataFrame) -> DataFrame:
        """Add the number of ``cells`` required by each node's group."""
        group_keys = ["anchor", "is_clique"]
        cell_fraction = greatest(
            col("size") / NGRAMS_PER_CELL, lit(1 / self.cell_nodes)
        )
        return skew_join(
            nodes,
            nodes.groupBy(*group_keys).agg(ceil(F.sum(cell_fraction)).alias("cells")),
            group_keys,
        )

    def _near_consensus(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the members within half the maximum Jaccard distance of their group's consensus set.

        The consensus set contains the n-grams that occur in a majority of the members sampled for that ``anchor``.
        """
        sample = _with_ngrams(
            top_n_per_group(
                members, ["anchor"], [xxhash64("node")], CONSENSUS_SAMPLE_SIZE
            ),
            candidates,
        )
        ngram_counts = (
            sample.select("anchor", explode("ngrams").alias("ngram"))
            .groupBy("anchor", "ngram")
            .count()
        )
        majority_ngrams = ngram_counts.filter(2 * col("count") > CONSENSUS_SAMPLE_SIZE)
        centres = majority_ngrams.groupBy("anchor").agg(
            collect_list("ngram").alias("centre")
        )
        intersection_size = size(array_intersect("ngrams", "centre"))
        similarity = intersection_size / (
            col("size") + size("centre") - intersection_size
        )
        members_with_centre = skew_join(
            _with_ngrams(members, candidates), centres, ["anchor"]
        )
        return members_with_centre.filter(
            similarity >= (1 + self.threshold) / 2 + EPSILON
        ).select("node")

    def _homes(self, bucket_entries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Assign each node a group (``crowd``) and ``cell``. Multi-cell groups split into a clique and a remainder."""
        nodes = (
            _select_anchors(bucket_entries)
            .join(candidates.drop("ngrams"), "node")
            .withColumn("is_clique", lit(False))
        )
        nodes = scratch_table(self._with_cells(nodes), "crowds")
        if not (multi_cell_nodes := nodes.filter(col("cells") > 1)).isEmpty():
            clique_nodes = self._near_consensus(
                multi_cell_nodes, candidates
            ).withColumn("is_clique", lit(True))
            clique_nodes = broadcast_if_small(scratch_table(clique_nodes, "cliques"))
            regrouped_nodes = (
                multi_cell_nodes.drop("cells", "is_clique")
                .join(clique_nodes, "node", "left")
                .fillna({"is_clique": False})
            )
            nodes = nodes.filter(col("cells") == 1).unionByName(
                self._with_cells(regrouped_nodes)
            )
        group = struct("anchor", "is_clique", "cells")
        cell = _cell_id(group, pmod(xxhash64("node"), col("cells")))
        return nodes.select("node", "copies", group.alias("crowd"), cell.alias("cell"))

    def _ngram_lists(self, texts: pa.Array) -> list[pa.Array]:
        ngram_sets = hash_ngram_sets(texts, self.n)
        return [
            list_array(
                lengths_to_offsets([len(ngrams) for ngrams in ngram_sets]),
                np.concatenate(ngram_sets).view(np.int64),
            )
        ]

    def _verify(self, tile: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(tile["ngrams"]).to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(
            pc.list_flatten(tile["ngrams"]).to_numpy(), sizes
        )
        is_similar = overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold
        is_tile_pair = tile["visited"].to_numpy()[:, None] == tile["cell"].to_numpy()
        accumulator = LinkAccumulator(tile)
        accumulator.add(*np.nonzero(np.triu(is_similar & is_tile_pair, 1)))
        return accumulator.table()
