"""Tests for erasure shuffle volume and for committing multiple batches of days."""

import random

import pytest

from inkmeter import Tables
from inkmeter.jobs import erasure
from inkmeter.sinks.versions import VersionedTable
from tests.compare import assert_rows_equal
from tests.madeup import make_event, later
from tests.shuffles import shuffled
from tests.stored import list_commits

# Use random synthetic URLs so that they do not compress.
URLS = [random.Random(n).randbytes(250).hex() for n in range(3000)]
EVENTS = [
    make_event(
        at=later(days=n % 3),
        user_id=f"u{n % 20}" if n % 7 else None,
        session_id=f"s{n % 10}",
        url=url,
    )
    for n, url in enumerate(URLS)
]
EXPECTED_RETAINED_ROWS = [(row["url"],) for row in EVENTS if row["session_id"] != "s1"]


@pytest.fixture
def table(spark, make_data, tmp_path) -> VersionedTable:
    events_df = Tables(spark, make_data(client_events=EVENTS)).client_events()
    versioned_table = VersionedTable(
        spark, str(tmp_path), events_df.schema, day_column="timestamp"
    )
    versioned_table.update(events_df, "loaded")
    return versioned_table


def test_retained_events_are_not_shuffled(spark, table):
    with shuffled(spark) as shuffle_metrics:
        erasure.erase_users(table, spark.sql("SELECT 'u1' AS user_id"), "erased")
    assert_rows_equal(table.read().select("url"), EXPECTED_RETAINED_ROWS)
    assert 0 < shuffle_metrics["bytes"] < 50 * len(EVENTS)


def test_erasure_exceeding_broadcast_limit_uses_single_commit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(erasure, "ID_BYTES_PER_RUN", 1)
    erasure.erase_users(table, spark.sql("SELECT 'u1' AS user_id"), "erased")
    assert_rows_equal(table.read().select("url"), EXPECTED_RETAINED_ROWS)
    assert len(list_commits(table.path)) == 2
