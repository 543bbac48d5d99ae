"""Test the graph analyses against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from inkmeter.plans.articles.flow import article_onward_value, article_pagerank
from inkmeter.plans.articles.related import article_communities
from inkmeter.plans.audience.identity import reader_identity_stitching
from tests.compare import assert_rows_equal, run_duckdb_query, collect_rows
from tests.madeup import make_event, later

SESSION_PATHS_SQL = """
SELECT property_name, list(wp_post_id ORDER BY timestamp, wp_post_id)
FROM (SELECT DISTINCT property_name, session_id, timestamp, wp_post_id FROM client_events
      WHERE NOT is_bot AND type = 'page_impression' AND session_id <> '' AND wp_post_id <> 0)
GROUP BY property_name, session_id
"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def build_site_graphs(data_dir: str) -> dict[str, tuple[Counter, Counter]]:
    """Return each site's view counts per post and transition counts between consecutive views."""
    graphs = defaultdict(lambda: (Counter(), Counter()))
    for site, path in run_duckdb_query(data_dir, SESSION_PATHS_SQL).fetchall():
        graphs[site][0].update(path)
        graphs[site][1].update(pairwise(path))
    return graphs


def test_pagerank(spark, data_dir):
    expected = []
    for site, (posts, transitions) in build_site_graphs(data_dir).items():
        edges = {(a, b): weight for (a, b), weight in transitions.items() if a != b}
        incoming, outgoing = Counter(), Counter()
        for (a, b), weight in edges.items():
            outgoing[a] += weight
            incoming[b] += weight
        score = dict.fromkeys(posts, 1 / len(posts))
        for _ in range(20):
            received = dict.fromkeys(
                posts,
                sum(score[post] for post in posts if not outgoing[post]) / len(posts),
            )
            for (a, b), weight in edges.items():
                received[b] += score[a] * weight / outgoing[a]
            score = {post: 0.15 / len(posts) + 0.85 * received[post] for post in posts}
        expected += [
            (site, post, incoming[post], outgoing[post], score[post]) for post in posts
        ]
    assert_rows_equal(article_pagerank(spark, data_dir), expected)


def test_onward_value(spark, data_dir):
    revenue_sql = (
        "SELECT property_name, wp_post_id, sum(earned)::DOUBLE FROM ${human_events}"
    )
    rows = run_duckdb_query(
        data_dir, f"{revenue_sql} WHERE session_id <> '' AND earned > 0 GROUP BY ALL"
    ).fetchall()
    revenue = {(site, post): amount for site, post, amount in rows}
    expected = []
    for site, (views, transitions) in build_site_graphs(data_dir).items():
        value = direct_value = {
            post: revenue.get((site, post), 0.0) / views[post] for post in views
        }
        for _ in range(10):
            next_value = dict(direct_value)
            for (a, b), count in transitions.items():
                next_value[a] += count / views[a] * value[b]
            value = next_value
        expected += [
            (site, post, views[post], direct_value[post], value[post]) for post in views
        ]
    assert_rows_equal(article_onward_value(spark, data_dir), expected)


def test_identity_stitching(spark, data_dir):
    sql = "SELECT DISTINCT property_name, session_id, user_id FROM ${human_events} WHERE has_reader"
    session_users = run_duckdb_query(data_dir, sql).fetchall()
    components = {user: {user} for _, _, user in session_users}
    first_user_by_session = {}
    for site, session, user in session_users:
        if session:
            merged = (
                components[user]
                | components[first_user_by_session.setdefault((site, session), user)]
            )
            components.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        reader_identity_stitching(spark, data_dir),
        [(user, min(ids), len(ids)) for user, ids in components.items()],
    )


def modularity(edges: Counter, labels: dict) -> float:
    """Return the modularity of ``labels``. ``edges`` must hold each edge's weight in both directions."""
    volumes = Counter()
    for (a, _), weight in edges.items():
        volumes[labels[a]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if labels[a] == labels[b]
    )
    return (
        internal_weight / edges.total()
        - sum(volume**2 for volume in volumes.values()) / edges.total() ** 2
    )


def move_nodes_sequentially(edges: Counter, labels: dict, movable_nodes: list) -> dict:
    neighbours = defaultdict(dict)
    degrees = Counter()
    volumes = Counter()
    total_weight = edges.total()
    for (a, b), weight in edges.items():
        neighbours[a][b] = weight * (a != b)
        degrees[a] += weight
        volumes[labels[a]] += weight
    previous_labels = None
    while labels != previous_labels:
        previous_labels, labels = labels, dict(labels)
        for node in movable_nodes:
            weights = Counter({labels[node]: 0})
            for neighbour, weight in neighbours[node].items():
                weights[labels[neighbour]] += weight
            volumes[labels[node]] -= degrees[node]
            labels[node] = max(
                weights,
                key=lambda label: weights[label] * total_weight
                - degrees[node] * volumes[label],
            )
            volumes[labels[node]] += degrees[node]
    return labels


def sequential_louvain_modularity(edges: Counter) -> float:
    while True:
        singleton_labels = {node: node for node, _ in edges}
        labels = move_nodes_sequentially(
            edges, singleton_labels, list(singleton_labels)
        )
        if labels == singleton_labels:
            return modularity(edges, labels)
        edges = Counter((labels[a], labels[b]) for a, b in edges.elements())


def test_communities_cover_all_posts_and_approximate_sequential_louvain(
    spark, large_data
):
    actual = collect_rows(article_communities(spark, large_data))
    community = {(site, post): label for site, post, label, *_ in actual}
    graphs = build_site_graphs(large_data)
    assert sorted(row[:2] for row in actual) == sorted(
        (site, post) for site in graphs for post in graphs[site][0]
    )
    sizes = Counter((site, label) for (site, _), label in community.items())
    assert all(
        size == sizes[site, label] and community[site, label] == label
        for site, _, label, size, *_ in actual
    )

    sessions = defaultdict(list)
    for site, path in sorted(
        run_duckdb_query(large_data, SESSION_PATHS_SQL).fetchall()
    ):
        sessions[site] += [sorted(set(path))] * (len(set(path)) > 1)
    for site in sorted(sessions, key=lambda site: len(sessions[site]))[-3:]:
        session_posts = {
            f"visit {index}": posts for index, posts in enumerate(sessions[site])
        }
        reads = [
            (session, post)
            for session, posts in session_posts.items()
            for post in posts
        ]
        edges = Counter([*reads, *(read[::-1] for read in reads)])
        labels = {
            node: community[
                site, session_posts[node][0] if node in session_posts else node
            ]
            for node, _ in edges
        }
        actual_modularity = modularity(
            edges, move_nodes_sequentially(edges, labels, list(session_posts))
        )
        assert actual_modularity >= 0.95 * sequential_louvain_modularity(edges), site


def test_posts_in_same_session_share_community_when_separated_by_hub(spark, make_data):
    paths = [
        [first, 99, first + 1, 99, first + 2]
        for first in (10, 20, 30)
        for _ in range(4)
    ]
    events = [
        make_event(at=later(minutes=step), wp_post_id=post_id, session_id=f"s{session}")
        for session, path in enumerate(paths)
        for step, post_id in enumerate(path)
    ]
    actual = (
        article_communities(spark, make_data(client_events=events))
        .filter("wp_post_id <> 99")
        .collect()
    )
    assert len({(row.wp_post_id // 10, row.community_id) for row in actual}) == 3
    assert len({row.community_id for row in actual}) == 3
