"""Tests for the shuffle volume of streaming deduplication."""

import random

from inkmeter.streaming.dedupe import stream_event_dedupe
from tests.compare import assert_rows_equal
from tests.madeup import make_event, later
from tests.shuffles import shuffled


def test_unique_events_are_not_shuffled(spark, make_data):
    rng = random.Random(1)
    # Use random synthetic URLs so that they do not compress.
    events = [
        make_event(at=later(days=n % 3), url=rng.randbytes(250).hex())
        for n in range(3000)
    ]
    duplicates = [{**row, "received_at": later(days=9)} for row in events[::100]]
    data_dir = make_data(client_events=events + duplicates)
    with shuffled(spark) as shuffle_metrics:
        deduplicated_df = stream_event_dedupe(spark, data_dir)
    assert_rows_equal(deduplicated_df.select("url"), [(row["url"],) for row in events])
    assert 0 < shuffle_metrics["bytes"] < 100 * len(events)
