"""Compute each post's exact top co-occurring posts by shared sessions, without exploding long sessions into pairs.

Short sessions are exploded into pairs, which takes bounded work per read. A long session, such as a crawler's, may
cover an entire site. Posts read by exactly the same long sessions form an equivalence class, classes are partitioned
into tiles, and each pair of tiles is compared with one matrix multiplication. Each task emits only the top few
partners per class, plus the counts for pairs that also occur in short sessions. No session is dropped or truncated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from inkmeter.keys import POST_KEY, SESSION_KEY, SITE
from inkmeter.operators.graphs import symmetrize_edges
from inkmeter.operators.joins import skew_join
from inkmeter.operators.ordered import (
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from inkmeter.storage import scratch_table

POST_PAIR_KEY = [SITE, "source", "target"]
CLASS_PAIR_KEY = [SITE, "source_class", "target_class"]
TILE_PAIR_KEY = [SITE, "source_tile", "target_tile"]

LONG_SESSION_POSTS = 64
TILE_CLASSES = 1024
# Each task compares a tile with this many others, so a class's top N is selected across all of them before a shuffle.
TILES_PER_TASK = 64


def _count_short_session_pairs(reads: DataFrame) -> DataFrame:
    session_posts = reads.groupBy(*SESSION_KEY).agg(
        sort_array(collect_list("wp_post_id")).alias("posts")
    )
    sources = session_posts.select(
        SITE, "posts", posexplode("posts").alias("at", "source")
    )
    pairs = sources.select(
        SITE,
        "source",
        explode(F.slice("posts", col("at") + 2, size("posts"))).alias("target"),
    )
    return symmetrize_edges(
        pairs.groupBy(*POST_PAIR_KEY).agg(count("*").alias("shared"))
    )


def _classes(long_reads: DataFrame) -> DataFrame:
    """Return each post's equivalence ``class`` and its ``lowest`` post ID. Classes are numbered per site by that ID."""
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "session_id")) for seed in (0, 1))
    )
    posts = scratch_table(
        long_reads.groupBy(*POST_KEY).agg(fingerprint.alias("sessions")), "fingerprints"
    )
    classes = posts.groupBy(SITE, "sessions").agg(F.min("wp_post_id").alias("lowest"))
    numbered = with_running_aggregates(
        classes, [SITE], ["lowest"], shiftright("lowest", 16), number=sum_before(lit(1))
    )
    return skew_join(posts, numbered, [SITE, "sessions"]).select(
        *POST_KEY, col("number").alias("class"), "lowest"
    )


def _make_tile_comparator(tile_size: int, top_n: int, min_shared: int) -> Callable:
    """Build the ``applyInArrow`` function that counts shared sessions between the classes of two tiles.

    Each input row is either a session with its ``sources`` and ``targets``, or a requested matrix cell (``asked``).
    """

    def to_incidence_matrix(class_indices: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(class_indices), tile_size), np.float32)
        matrix[
            np.repeat(np.arange(len(class_indices)), class_indices.value_lengths()),
            class_indices.flatten(),
        ] = 1
        return matrix

    def compare_tiles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((tile_size, tile_size), np.int64)
        is_requested = np.zeros((tile_size, tile_size), bool)
        for batch in batches:
            is_requested.flat[batch["asked"].drop_null().to_numpy()] = True
            sessions = batch.filter(batch["asked"].is_null())
            counts += (
                to_incidence_matrix(sessions["sources"]).T
                @ to_incidence_matrix(sessions["targets"])
            ).astype(np.int64)
        sort_keys = counts * tile_size - np.arange(tile_size)
        top_n_cutoff = np.partition(sort_keys, max(tile_size - top_n, 0))[
            :, [max(tile_size - top_n, 0)]
        ]
        rows, columns = np.nonzero(
            (is_requested & (counts > 0))
            | ((sort_keys >= top_n_cutoff) & (counts >= min_shared))
        )
        class_ids = (
            rows + tile_size * key[1].as_py(),
            columns + tile_size * key[2].as_py(),
        )
        yield pa.record_batch(
            [pa.repeat(key[0], len(rows)), *class_ids, counts[rows, columns]],
            [*CLASS_PAIR_KEY, "long"],
        )

    return compare_tiles


def _count_long_sessions(
    class_reads: DataFrame,
    requested_pairs: DataFrame,
    tile_size: int,
    top_n: int,
    min_shared: int,
) -> DataFrame:
    """Count shared ``long`` sessions for the requested class pairs and for each class's ``top_n`` partners per tile."""
    tile = floor(col("class") / tile_size).alias("tile")
    index_in_tile = col("class") % tile_size
    slices = scratch_table(
        class_reads.groupBy(*SESSION_KEY, tile).agg(
            collect_list(index_in_tile).alias("places")
        ),
        "slices",
    )
    session_tiles = slices.groupBy(*SESSION_KEY).agg(
        collect_list("tile").alias("tiles")
    )
    replicated_slices = skew_join(slices, session_tiles, SESSION_KEY).select(
        *SESSION_KEY, "tile", explode("tiles"), "places"
    )
    sources = replicated_slices.toDF(
        *SESSION_KEY, "source_tile", "target_tile", "sources"
    )
    targets = replicated_slices.toDF(
        *SESSION_KEY, "target_tile", "source_tile", "targets"
    )
    requested_cells = requested_pairs.select(
        SITE,
        *(
            floor(col(f"{side}_class") / tile_size).alias(f"{side}_tile")
            for side in ("source", "target")
        ),
        (
            col("source_class") % tile_size * tile_size
            + col("target_class") % tile_size
        ).alias("asked"),
    )
    tile_inputs = sources.join(targets, [*TILE_PAIR_KEY, "session_id"]).unionByName(
        requested_cells.distinct(), allowMissingColumns=True
    )
    # Tiles are small but compute-heavy, so set an explicit partition count to keep AQE from coalescing them.
    num_partitions = int(
        tile_inputs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    banded = tile_inputs.withColumn("band", floor(col("target_tile") / TILES_PER_TASK))
    tile_pairs = banded.repartition(
        num_partitions, SITE, "source_tile", "band"
    ).groupBy(*TILE_PAIR_KEY, "band")
    schema = f"{SITE} string, source_class long, target_class long, long long"
    return tile_pairs.applyInArrow(
        _make_tile_comparator(tile_size, top_n, min_shared), schema
    )


def _with_long_session_counts(
    short_counts: DataFrame,
    long_reads: DataFrame,
    top_n: int,
    min_shared: int,
    tile_size: int,
) -> DataFrame:
    """Return total counts for the pairs in ``short_counts`` and each post's ``top_n`` partners by long sessions alone.

    Any other pair shares only long sessions, so it ranks below those partners regardless of their short-session counts.
    """
    members = scratch_table(_classes(long_reads), "classes")
    for side in ("source", "target"):
        short_counts = skew_join(
            short_counts,
            members.drop("lowest").toDF(SITE, side, f"{side}_class"),
            [SITE, side],
            "left",
        )
    short_counts = scratch_table(short_counts, "short-pairs")
    class_reads = skew_join(
        long_reads, members.filter(col("wp_post_id") == col("lowest")), POST_KEY
    )
    long_counts = scratch_table(
        _count_long_sessions(
            class_reads, short_counts.dropna(), tile_size, top_n, min_shared
        ),
        "class-pairs",
    )

    def top_n_per_class(df: DataFrame, tiebreak_col: str) -> DataFrame:
        return top_n_per_group(
            df, [SITE, "source_class"], [desc("long"), tiebreak_col], top_n
        ).drop("position")

    first_members = top_n_per_group(
        members, [SITE, "class"], ["wp_post_id"], top_n
    ).select(*POST_KEY, "class")
    first_members = first_members.toDF(SITE, "target", "target_class")
    targets = skew_join(
        top_n_per_class(long_counts, "target_class"),
        first_members,
        [SITE, "target_class"],
    )
    sources = members.drop("lowest").toDF(SITE, "source", "source_class")
    candidates = skew_join(
        sources, top_n_per_class(targets, "target"), [SITE, "source_class"]
    ).select(*POST_PAIR_KEY, "long")
    total_counts = skew_join(short_counts, long_counts, CLASS_PAIR_KEY, "left").select(
        *POST_PAIR_KEY, col("shared") + zeroifnull("long")
    )
    pairs = candidates.filter(col("source") != col("target")).union(total_counts)
    return pairs.groupBy(*POST_PAIR_KEY).agg(F.max("long").alias("shared"))


def top_cooccurring_posts(
    reads: DataFrame,
    partners: int,
    min_shared: int,
    long_session_threshold: int = LONG_SESSION_POSTS,
    tile_classes: int = TILE_CLASSES,
) -> DataFrame:
    """Return the ``target`` posts with the most ``shared`` sessions for each ``source`` post, ranked by ``position``.

    ``reads`` must contain distinct (session, post) pairs and is scanned several times. ``long_session_threshold``
    and ``tile_classes`` control how the work is partitioned and do not affect the result.
    """
    session_sizes = reads.groupBy(*SESSION_KEY).count()
    long_sessions = scratch_table(
        session_sizes.filter(col("count") > long_session_threshold).drop("count"),
        "long-sessions",
    )
    counts = _count_short_session_pairs(
        skew_join(reads, long_sessions, SESSION_KEY, "left_anti")
    )
    if not long_sessions.isEmpty():
        long_reads = scratch_table(
            skew_join(reads, long_sessions, SESSION_KEY), "long-reads"
        )
        # Request one extra partner because a post may appear in its own class's top N.
        counts = _with_long_session_counts(
            counts, long_reads, partners + 1, min_shared, tile_classes
        )
    frequent_pairs = counts.filter(col("shared") >= min_shared)
    return top_n_per_group(
        frequent_pairs, [SITE, "source"], [desc("shared"), "target"], partners
    )
