"""Test the skew-safe operators against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, explode, floor, lit

from inkmeter.operators import ordered
from inkmeter.operators.cooccurrence import top_cooccurring_posts
from inkmeter.operators.graphs import connected_components, find_communities
from inkmeter.operators.joins import as_of_join
from tests.compare import assert_rows_equal, collect_rows
from tests.madeup import later


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_width(spark, block_width):
    choice = random.Random(1).choice
    rows = [
        (choice("aaab"), step, choice([None, -2, 1, 5, 9])) for step in range(120)
    ] + [("alone", 0, 1)]
    value_col = col("value")
    actual_df = ordered.with_running_aggregates(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        floor(col("step") / block_width),
        total=ordered.sum_before(value_col),
        most=ordered.max_before(value_col),
        least=ordered.min_after(value_col),
    )
    expected = []
    for key, step, value in rows:
        preceding = [v for k, s, v in rows if k == key and s < step and v is not None]
        following = [v for k, s, v in rows if k == key and s > step and v is not None]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_rows_equal(actual_df, expected)


def test_rank_is_descending_for_values_of_any_sign(spark):
    choice = random.Random(2).choice
    rows = [
        (choice("ab"), float(choice([0, 0, -3, -1e9, 1, 2, 1000, 1001, 1e12])))
        for _ in range(60)
    ]
    actual_df = ordered.with_rank(
        spark.createDataFrame(rows, "key string, x double"), ["key"], col("x"), "rank"
    )
    assert_rows_equal(
        actual_df,
        [(key, x, 1 + sum(k == key and y > x for k, y in rows)) for key, x in rows],
    )


def test_forward_window_bounds_are_inclusive(spark):
    choice = random.Random(3).choice
    duration = timedelta(seconds=10)
    rows = [
        (
            choice("aab"),
            later(seconds=choice(range(0, 200, 5)), microseconds=choice([0, 0, 1])),
            choice([0, 1, 4]),
        )
        for _ in range(150)
    ]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, n int")
    actual_df = ordered.with_forward_window(
        df, ["key"], "at", duration, {"total": col("n")}, {"first": col("n") > 1}
    )
    expected = []
    for key, at, n in rows:
        window = [(t, m) for k, t, m in rows if k == key and at <= t <= at + duration]
        expected.append(
            (
                key,
                at,
                n,
                sum(m for _, m in window),
                min((t for t, m in window if m > 1), default=None),
            )
        )
    assert_rows_equal(actual_df, expected)


def test_as_of_join_matches_latest_change_at_or_before_timestamp(spark):
    facts = [("a", later(hours=hours)) for hours in (-1, 0, 0, 500)] + [
        ("b", later(hours=0))
    ]
    changes = [
        ("a", later(hours=0), 2, "tie won"),
        ("a", later(hours=0), 1, "tie lost"),
        ("a", later(hours=9), 0, None),
    ]
    joined_df = as_of_join(
        spark.createDataFrame(facts, "key string, at timestamp_ntz"),
        spark.createDataFrame(
            changes, "key string, changed timestamp_ntz, id int, note string"
        ),
        ["key"],
        "at",
        ["changed", "id"],
        "change",
    )
    assert_rows_equal(
        joined_df.select("key", "at", "change.id"),
        [(*fact, n) for fact, n in zip(facts, [None, 2, 2, 0, None])],
    )


def _group_by_label(labels_df) -> set[frozenset]:
    members = defaultdict(set)
    for *_, node, label in collect_rows(labels_df):
        members[label].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_handle_long_chains_stars_and_self_loops(spark):
    shuffled = random.Random(4).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        *((9999, leaf) for leaf in range(5000, 5200)),
    ]
    labels = connected_components(
        spark.createDataFrame(
            [*edges, (7000, 7000), *edges[:5]], "source long, target long"
        )
    )
    assert _group_by_label(labels) == set(
        map(frozenset, [range(301), shuffled, [9999, *range(5000, 5200)], [7000]])
    )


def test_recovers_planted_communities_despite_hub_node(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    edges = [("g", a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [("g", 99, node, 3) for node in range(40)] + [("g", 200, 201, 1)]
    labels = find_communities(
        spark.createDataFrame(
            edges, "graph string, source long, target long, weight long"
        ),
        ["graph"],
    )
    assert {group - {99} for group in _group_by_label(labels)} - {frozenset()} == set(
        map(frozenset, [*cliques, [200, 201]])
    )


@pytest.mark.parametrize("long_above", [1, 6, 1000])
@pytest.mark.parametrize(("seed", "min_shared"), [(1, 2), (2, 1), (3, 3)])
def test_top_cooccurring_posts_are_exact_for_any_long_session_threshold(
    spark, seed, min_shared, long_above
):
    rng = random.Random(seed)
    sizes = [60, 55, 50, 30, 12, *(rng.randint(1, 6) for _ in range(40))]
    sessions = {
        (site, f"s{n}"): rng.sample(range(-2, 60), size)
        for site in "ab"
        for n, size in enumerate(sizes)
    }
    reads = [(*session, post) for session, posts in sessions.items() for post in posts]

    pair_counts = Counter(
        (site, *pair)
        for (site, _), posts in sessions.items()
        for pair in permutations(posts, 2)
    )
    top_k_by_source = defaultdict(list)
    for (site, source, target), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        if count >= min_shared and len(top_k := top_k_by_source[site, source]) < 3:
            top_k.append((site, source, len(top_k) + 1, target, count))

    df = spark.createDataFrame(
        reads, "property_name string, session_id string, wp_post_id long"
    )
    actual_df = top_cooccurring_posts(
        df, 3, min_shared, long_above, tile_classes=7 * seed
    ).select("property_name", "source", "position", "target", "shared")
    assert_rows_equal(
        actual_df, [row for top_k in top_k_by_source.values() for row in top_k]
    )


def test_crawler_sessions_are_counted_without_materializing_pairs(spark):
    """Three sessions of 100,000 posts contain 15 billion pairs, too many to enumerate in a test run."""
    posts = spark.range(1, 100_001).select(
        lit("a").alias("property_name"), col("id").alias("wp_post_id")
    )
    df = top_cooccurring_posts(
        posts.withColumn("session_id", explode(lit(["x", "y", "z"]))),
        partners=2,
        min_shared=2,
    )
    assert_rows_equal(
        df.groupBy("target", "shared").count(),
        [(1, 3, 99_999), (2, 3, 99_999), (3, 3, 2)],
    )
