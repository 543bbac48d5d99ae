"""Near-duplicate vector detection using a subspace pigeonhole join with no false negatives.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. If the
coordinates are split into blocks, each with a proportional share of that bound, at least one block must be within
its share. The similarity join is therefore the union of one low-dimensional range join per block, followed by
exact verification. A random rotation is applied first to spread the variance evenly across blocks.

Each range join partitions its block into a grid. A vector belongs to one home cell and is replicated to the
lower-numbered cells within range, so each pair is compared once per block. A pair is counted only in the first
block that matches it. Rotated coordinates are quantized to small integers, with the range widened to compensate,
so that all tasks agree exactly on which block that is.

Sampling identifies dense regions with more vectors than a cell should hold. Vectors within half the threshold angle
of such a region's centroid form a clique. Its members count as linked and are compared only with non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    inline,
    sequence,
    shiftrightunsigned,
    size,
    try_mod,
    when,
    xxhash64,
)

from inkmeter.llm.batches import as_matrix, list_array, map_column, lengths_to_offsets
from inkmeter.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    compute_clique_link_stats,
    deduplicate_by_digest,
    assign_duplicate_clusters,
)
from inkmeter.llm.rows import bounded_sample, row_key
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.storage import scratch_table

# Norm of a quantized unit vector. Keeps squared distances below 2^24, so they are exact in single precision.
UNIT = 1024
# Number of a tile's home vectors compared per batch.
CHUNK_ROWS = 128
# Sample size for finding centroids, and the minimum linked vectors per centroid. These only affect performance.
CENTRE_SAMPLE, CENTRE_SUPPORT = 2048, 8
# Safety margin on the clique bound, so that rounding errors cannot create false links.
EPSILON = 1e-9
NO_CLIQUE = -1

GRID_CELL_KEY = ["dimensions", "block", "cell"]
SIDES = ["left", "right"]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to double precision and rescale them losslessly so their squares neither overflow nor underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _hash_vectors(vectors: pa.Array) -> list[pa.Array]:
    """Return a 128-bit hash of each finite, non-zero vector, and null for all others."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.split(values, np.cumsum(lengths)[:-1])
    is_valid = (row.any() and np.isfinite(row).all() for row in rows)
    return [
        pa.array(
            [
                xxhash.xxh3_128_digest(row) if ok else None
                for row, ok in zip(rows, is_valid)
            ],
            pa.binary(),
        )
    ]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, as_matrix(vectors.take(indices))


def _find_cluster_centroids(
    sample: np.ndarray, threshold: float, min_support: float
) -> np.ndarray:
    """Find centroids greedily, each the mean of the largest remaining neighbourhood in the sample."""
    adjacency = _cosine_similarities(sample, sample) >= threshold
    centroids = []
    while (
        cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= min_support:
        centroids.append(_normalize_rows(sample[cluster_mask]).mean(axis=0))
        adjacency[:, cluster_mask] = False
    return np.array(centroids).reshape(-1, sample.shape[1])


def _distance_factors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices such that ``left[i] @ right[j]`` is the squared distance between points ``i`` and ``j``."""
    points = points.astype(np.float32)
    sq_norms = (points**2).sum(axis=1)
    ones = np.ones(len(points), np.float32)
    return np.column_stack([points, sq_norms, ones]), np.column_stack(
        [-2 * points, ones, sq_norms]
    )


def _assign_grid_cells(
    points: np.ndarray, max_sq_dist: int, num_splits: int, stddev: float
) -> tuple[np.ndarray, ...]:
    """Return the row index, cell id and home-cell flag of each point-to-cell assignment.

    The space is bisected ``num_splits`` times, cycling through the axes, at quantiles of N(0, ``stddev`` squared).
    """
    rows = np.arange(len(points))
    sq_dists = np.zeros(len(points))
    cells = home_cells = np.zeros(len(points), np.int64)
    for axis, values in enumerate(points.T):
        num_bins = 1 << len(range(axis, num_splits, points.shape[1]))
        quantiles = np.array(
            [NormalDist(0, stddev).inv_cdf(i / num_bins) for i in range(1, num_bins)]
        )
        # Bins much narrower than the join range would increase replication without saving comparisons.
        step = math.isqrt(max_sq_dist) // 2 + 1
        edges = np.array(
            [-np.inf, *np.unique(np.rint(quantiles / step) * step), np.inf]
        )
        home_cells = home_cells * num_bins + np.searchsorted(edges, values, "right") - 1
        axis_dists = np.maximum(
            edges[:-1] - values[rows, None], values[rows, None] - edges[1:]
        ).clip(min=0)
        bin_sq_dists = sq_dists[:, None] + axis_dists**2
        assignment_idx, bin_idx = np.nonzero(bin_sq_dists <= max_sq_dist)
        rows = rows[assignment_idx]
        cells = cells[assignment_idx] * num_bins + bin_idx
        sq_dists = bin_sq_dists[assignment_idx, bin_idx]
    keep_mask = cells <= home_cells[rows]
    return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]


def _partner_partition(side: str, index: Column) -> Column:
    """Return the ``index``-th partition on one side of a cell, skipping those of the row's own clique."""
    return when(index < col(f"{side}_start"), index).otherwise(
        index + col(f"{side}_skipped")
    )


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links exactly those vector pairs whose double-precision cosine similarity is at least ``threshold``.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked, nor are
    vectors of different lengths. Identical vectors and duplicate rows are linked to each other. Null ids sort
    last, empty input gives empty output, and other columns are ignored.

    The remaining settings only affect performance: blocks have about ``block_dimensions`` coordinates, grid cells
    hold about ``cell_rows`` home vectors, and skewed cells are split into tiles of ``tile_rows`` rows per side.
    """

    threshold: float = 0.95
    block_dimensions: int = 8
    cell_rows: int = 8192
    tile_rows: int = 32768
    seed: int = 0
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return each row's id, ``n_links``, ``component_id`` (smallest connected id) and ``kept`` (is representative)."""
        vector = col(self.vector_column)
        keyed = embeddings.select(
            row_key(self.id_column, vector),
            vector.alias("vector"),
            vector.alias("digest"),
        )
        hashed = scratch_table(
            map_column(keyed, "digest", _hash_vectors, "digest binary"), "vectors"
        )
        nodes = deduplicate_by_digest(hashed)
        indexed = self._placed(nodes.select("node", "copies", "vector"))
        tiles = self._tiles(indexed).groupBy(*GRID_CELL_KEY, *SIDES)
        link_stats = tiles.applyInArrow(
            lambda tile: self._join(tile), LINK_STATS_SCHEMA
        ).union(compute_clique_link_stats(indexed))
        return assign_duplicate_clusters(hashed, nodes, link_stats).select(
            col("key.id").alias(self.id_column),
            "n_links",
            col("leader.id").alias("component_id"),
            (col("key") == col("leader")).alias("kept"),
        )

    def _blocks(self, dimensions: int) -> list[tuple[np.ndarray, int]]:
        """Return each block's axes and squared range. Quantization changes a difference by at most 1 per axis."""
        range_per_axis = UNIT * math.sqrt((2 - 2 * self.threshold) / dimensions) + 1
        blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / self.block_dimensions)
        )
        return [
            (axes, math.floor(len(axes) * range_per_axis**2) + 1) for axes in blocks
        ]

    def _placed(self, nodes: DataFrame) -> DataFrame:
        """Add each vector's ``clique`` (if any), rotated and quantized ``point``, and cell assignments (``visits``)."""
        num_cells = max(nodes.count() / self.cell_rows, 1)
        num_splits = math.ceil(math.log2(num_cells))
        sample = bounded_sample(nodes, "node", CENTRE_SAMPLE).toArrow()["vector"]
        min_support = max(len(sample) / num_cells, CENTRE_SUPPORT)
        centroids = {
            matrix.shape[1]: _find_cluster_centroids(
                matrix, self.threshold, min_support
            )
            for _, matrix in _group_by_dimension(sample)
        }
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + EPSILON
        rotations: dict[int, np.ndarray] = {}

        def rotate_and_quantize(matrix: np.ndarray) -> np.ndarray:
            dim = matrix.shape[1]
            if dim not in rotations:
                rotations[dim] = np.linalg.qr(
                    np.random.default_rng(self.seed).normal(size=(dim, dim))
                )[0]
            return np.rint(UNIT * _normalize_rows(matrix) @ rotations[dim])

        def index_batch(vectors: pa.Array) -> list[pa.Array]:
            lengths = pc.list_value_length(vectors).to_numpy()
            cliques = np.full(len(vectors), NO_CLIQUE)
            coordinates = np.zeros(lengths.sum(), np.int16)
            assignments = []
            for indices, matrix in _group_by_dimension(vectors):
                dim = matrix.shape[1]
                points = rotate_and_quantize(matrix)
                row_idx, centroid_idx = np.nonzero(
                    _cosine_similarities(matrix, centroids.get(dim, matrix[:0]))
                    >= half_angle_cosine
                )
                cliques[indices[row_idx]] = dim * CENTRE_SAMPLE + centroid_idx
                coordinates[np.repeat(lengths == dim, lengths)] = points.ravel()
                for block, (axes, max_sq_dist) in enumerate(self._blocks(dim)):
                    rows, cells, is_home = _assign_grid_cells(
                        points[:, axes], max_sq_dist, num_splits, UNIT / math.sqrt(dim)
                    )
                    assignments.append(
                        (
                            indices[rows],
                            np.full(len(rows), block, np.int32),
                            cells,
                            is_home,
                        )
                    )
            rows, *fields = map(np.concatenate, zip(*assignments))
            sorted_assignments = pa.StructArray.from_arrays(
                fields, ["block", "cell", "at_home"]
            ).take(np.argsort(rows))
            list_columns = list_array(
                lengths_to_offsets(lengths), coordinates
            ), list_array(lengths_to_offsets(np.bincount(rows)), sorted_assignments)
            return [pa.array(cliques, mask=cliques == NO_CLIQUE), *list_columns]

        output_schema = "clique long, point array<short>, visits array<struct<block: int, cell: long, at_home: boolean>>"
        with_dimensions = nodes.withColumns(
            {"dimensions": size("vector"), "point": col("vector")}
        )
        return scratch_table(
            map_column(with_dimensions, "point", index_batch, output_schema),
            "placed-vectors",
        )

    def _parts(self, assignments: DataFrame) -> DataFrame:
        """Compute each side's partition range and partner count per cell and clique. Non-members form one group."""
        cell_window = Window.partitionBy(*GRID_CELL_KEY)
        partitions = assignments.groupBy(*GRID_CELL_KEY, "clique").agg(
            ceil(count_if("at_home") / self.tile_rows).alias("left_count"),
            ceil(F.count("*") / self.tile_rows).alias("right_count"),
        )
        for side in SIDES:
            count = col(f"{side}_count")
            skipped = when(col("clique") != NO_CLIQUE, count).otherwise(0)
            start = F.sum(count).over(cell_window.orderBy("clique")) - count
            num_partners = F.sum(count).over(cell_window) - skipped
            partitions = partitions.withColumns(
                {
                    f"{side}_start": start,
                    f"{side}_skipped": skipped,
                    f"{side}_met": num_partners,
                }
            )
        return partitions

    def _tiles(self, indexed: DataFrame) -> DataFrame:
        """Pair each ``left`` partition of a cell's home rows with each ``right`` partition of its home and replica rows."""
        salted = indexed.withColumn("ticket", shiftrightunsigned(xxhash64("node"), 1))
        assignments = (
            salted.fillna({"clique": NO_CLIQUE})
            .select("*", inline("visits"))
            .drop("visits")
        )
        partitions = broadcast_if_small(
            scratch_table(self._parts(assignments), "grid-cells")
        )
        own_partitions = {
            f"own_{side}": col(f"{side}_start") + try_mod("ticket", f"{side}_count")
            for side in SIDES
        }
        # Negative indices pair a home row with the right partitions; the others pair any row with the left partitions.
        index = col("turn")
        first_index = when(col("at_home"), -col("right_met")).otherwise(0)
        left = when(index < 0, col("own_left")).otherwise(
            _partner_partition("left", index)
        )
        right = when(index < 0, _partner_partition("right", -1 - index)).otherwise(
            col("own_right")
        )
        return (
            skew_join(assignments, partitions, [*GRID_CELL_KEY, "clique"])
            .withColumns(own_partitions)
            .withColumn("turn", explode(sequence(first_index, col("left_met"))))
            .withColumns({"left": left, "right": right})
            .withColumn("is_left", col("at_home") & (col("left") == col("own_left")))
            .withColumn("is_right", col("right") == col("own_right"))
            .filter((index < 0) | ((index < col("left_met")) & ~col("is_left")))
            .select(
                *assignments.drop("clique", "ticket").columns,
                *SIDES,
                "is_left",
                "is_right",
            )
        )

    def _join(self, tile: pa.Table) -> pa.Table:
        """Range-join a tile on its block and verify the candidate pairs that no earlier block matches."""
        points = as_matrix(tile["point"])
        vectors = as_matrix(tile["vector"])
        *earlier_blocks, (axes, max_sq_dist) = self._blocks(points.shape[1])[
            : tile["block"][0].as_py() + 1
        ]
        nodes = tile["node"].to_numpy()
        is_home = tile["at_home"].to_numpy()
        # Sort on the axis the grid splits last, so each batch of left rows only scans a window of the right rows.
        sort_key = points[:, axes[-1]].astype(np.int64)
        radius = math.isqrt(max_sq_dist)
        order = np.argsort(sort_key)
        left_rows = order[tile["is_left"].to_numpy()[order]]
        right_rows = order[tile["is_right"].to_numpy()[order]]
        left_factors, right_factors = _distance_factors(points[:, axes])
        right_factors = right_factors[right_rows]
        right_keys = sort_key[right_rows]

        accumulator = LinkAccumulator(tile)
        for start in range(0, len(left_rows), CHUNK_ROWS):
            batch = left_rows[start : start + CHUNK_ROWS]
            window = slice(
                *np.searchsorted(
                    right_keys,
                    [sort_key[batch[0]] - radius, sort_key[batch[-1]] + radius + 1],
                )
            )
            in_range = left_factors[batch] @ right_factors[window].T <= max_sq_dist
            row_mask = in_range.any(axis=1)
            column_mask = in_range.any(axis=0)
            left = batch[row_mask]
            right = right_rows[window][column_mask]
            candidates = in_range[:, column_mask][row_mask]
            candidates &= ~is_home[right] | (nodes[left, None] < nodes[right])
            for other_axes, other_max_sq_dist in earlier_blocks:
                other_left_factors = _distance_factors(points[left][:, other_axes])[0]
                candidates &= (
                    other_left_factors
                    @ _distance_factors(points[right][:, other_axes])[1].T
                    > other_max_sq_dist
                )
            if candidates.any():
                row_idx, column_idx = np.nonzero(
                    candidates
                    & (
                        _cosine_similarities(vectors[left], vectors[right])
                        >= self.threshold
                    )
                )
                accumulator.add(left[row_idx], right[column_idx])
        return accumulator.table()
