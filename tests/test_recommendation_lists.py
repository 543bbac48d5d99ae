"""Tests that recommendations shuffle few rows and do not depend on how the work is sharded."""

import random
from datetime import datetime

from inkmeter.models import recommendations
from tests.compare import assert_rows_equal, collect_rows
from tests.madeup import make_event
from tests.shuffles import shuffled


def test_candidate_shuffle_is_bounded_and_results_are_independent_of_sharding(
    spark, make_data, monkeypatch
):
    rng = random.Random(1)
    events = [
        make_event(
            at=datetime(2025, 10, 1, 0, minute),
            user_id=f"u{user}",
            property_name="ab"[post_id % 2],
            wp_post_id=post_id,
        )
        for user in range(300)
        for minute, post_id in enumerate(rng.sample(range(1, 1001), 30))
    ]
    data_dir = make_data(client_events=events)
    with shuffled(spark) as shuffle_metrics:
        baseline_rows = collect_rows(
            recommendations.article_recommendations(spark, data_dir)
        )
    assert len(baseline_rows) == 3000 and 0 < shuffle_metrics["rows"] < 12 * len(events)

    for name, size in {
        "NOMINATIONS_PER_SHARD": 200,
        "LINKS_PER_ROW": 5,
        "RANKS_PER_ROW": 7,
    }.items():
        monkeypatch.setattr(recommendations, name, size)
    assert_rows_equal(
        recommendations.article_recommendations(spark, data_dir), baseline_rows
    )
