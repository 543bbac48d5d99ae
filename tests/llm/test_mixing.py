import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from inkmeter.llm.mixing import (
    MAX_LANDING_UNITS,
    SourceMix,
    run_flight_phase,
    run_landing_phase,
)
from inkmeter.llm.queries import build_cyclic_weights, source_mix_plan
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    stored_rows,
    table,
    with_conflicting_columns,
)


def compute_expected_targets(source_sizes: dict[str, int]) -> dict[str, float]:
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))}
    targets: dict[str, float] = {}
    while True:
        uncapped_sources = [source for source in source_sizes if source not in targets]
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        capped_targets = {
            source: 3.0 * source_sizes[source]
            for source in uncapped_sources
            if size_per_weight * weights[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: size_per_weight * weights[source] for source in uncapped_sources
            }
        targets |= capped_targets


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    inclusion_probs = rng.uniform(0.05, 0.95, 60)
    balancing_vars = np.column_stack(
        [np.ones(60), rng.choice([0, 7, 7, 7, 40, 900], 60)]
    )
    flight_results = np.array(
        [run_flight_phase(inclusion_probs, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(
        flight_results @ balancing_vars, inclusion_probs @ balancing_vars
    )
    assert ((flight_results > 0) & (flight_results < 1)).sum(
        axis=1
    ).max() <= MAX_LANDING_UNITS
    assert np.abs(flight_results.mean(axis=0) - inclusion_probs).max() < 0.05


def test_landing_phase_has_much_lower_error_than_independent_sampling():
    rng = np.random.default_rng(2)
    inclusion_probs = np.full(300, 0.4)
    balancing_vars = np.column_stack([np.ones(300), np.rint(rng.lognormal(5, 1, 300))])
    balanced_samples = np.array(
        [
            run_landing_phase(
                run_flight_phase(inclusion_probs, balancing_vars, rng),
                balancing_vars,
                rng,
            )
            for _ in range(50)
        ]
    )
    independent_samples = rng.random((50, 300)) < inclusion_probs
    assert set(balanced_samples.ravel()) == {0, 1}
    mean_errors = [
        np.abs((samples - inclusion_probs) @ balancing_vars).mean(axis=0)
        for samples in (balanced_samples, independent_samples)
    ]
    assert mean_errors[0][0] < 1.5 and mean_errors[0][1] < mean_errors[1][1] / 50


def test_sample_data_meets_source_targets(spark, medium_data):
    rows = stored_rows(medium_data, "documents")
    doc_sizes = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in rows
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    targets = compute_expected_targets(source_sizes)
    plan = source_mix_plan(spark, medium_data).collect()
    assert {row.doc_id: row.size for row in plan} == doc_sizes and len(plan) == len(
        rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_skewed_multi_block_source_and_capped_sources(spark):
    rng = random.Random(1)
    doc_counts = {"a": 1500, "b": 20, "c": 60, "d": 300, "é": 400}
    rows = [
        (f"{source}{n}", source, rng.randint(1, 200))
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs_df = table(spark, rows, "doc_id string, source string, tokens int")
    mix = SourceMix(block_rows=100, size_column="tokens")
    plan = mix.plan(docs_df, build_cyclic_weights(docs_df)).collect()
    assert_rows_equal(
        mix.plan(docs_df.repartition(5), build_cyclic_weights(docs_df)),
        [tuple(row) for row in plan],
    )
    targets = compute_expected_targets(
        {
            source: sum(row[2] for row in rows if row[1] == source)
            for source in doc_counts
        }
    )
    for source, count in doc_counts.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], abs=10
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            count * source_rows[0].target / source_rows[0].source_size, abs=3
        )
    assert {row.copies for row in plan if row.source in "bc"} == {3}


def test_weights_cycle_in_code_point_order(spark):
    docs_df = documents(
        spark, [(0, "x", source) for source in (None, "b", "B", "", "😀", "￿", "b")]
    )
    assert_rows_equal(
        build_cyclic_weights(docs_df),
        [("", 1), ("B", 2), ("b", 3), ("￿", 1), ("😀", 2), (None, 3)],
    )


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (6, "word " * 300_000, "c"), (7, "no weight", "d")]
        )
    )
    weights_df = table(
        spark,
        [("a", 1.0), ("b", 0.0), ("c", 1.0), (None, 5.0)],
        "source string, weight double",
    )
    mix = SourceMix(scale=5.0)
    expected = [
        (1, 3),
        (None, 3),
        (5, 3),
        (5, 3),
        (6, 3),
        (2, 0),
        (None, 0),
        (3, 0),
        (4, 0),
        (4, 0),
        (7, 0),
    ]
    assert_rows_equal(
        mix.plan(docs_df, weights_df).select("doc_id", "copies"), expected
    )
    sampled_df = docs_df.filter(col("source").isin("a", "c"))
    assert_rows_equal(
        mix.apply(docs_df, weights_df), sampled_df.union(sampled_df).union(sampled_df)
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert SourceMix().plan(docs_df, build_cyclic_weights(docs_df)).collect() == []
