"""Tests that the partition count for duplicate detection scales with the input size."""

import re

import pytest

from inkmeter.plans.roi.audits import deduplicated_content_roi
from inkmeter.plans.tracking.deliveries import duplicate_event_impact
from inkmeter.storage import get_size_bytes
from tests.madeup import make_event, post


@pytest.mark.parametrize("analysis", [duplicate_event_impact, deduplicated_content_roi])
def test_events_are_repartitioned_by_input_size_before_aggregation(
    spark, make_data, monkeypatch, analysis
):
    data_dir = make_data(
        client_events=[make_event(user_id=f"u{n}") for n in range(20_000)],
        post_metadata=[post()],
    )

    def get_num_partitions() -> int:
        plan = analysis(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        (exchange_match,) = re.finditer(
            r"Exchange hashpartitioning\(timestamp#.*?, (\d+)\), [A-Z]", plan
        )
        assert "Aggregate" not in plan[exchange_match.end() :].partition("FileScan")[0]
        return int(exchange_match[1])

    assert get_num_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("inkmeter.operators.repeats.STORED_BYTES_PER_TASK", 100)
    assert (
        get_num_partitions()
        >= get_size_bytes(spark, f"{data_dir}/client_events.parquet") / 100
    )
