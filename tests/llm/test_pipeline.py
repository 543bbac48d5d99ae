from collections import Counter

import pytest

import corpus_pipeline
from inkmeter.llm.rows import read_table
from inkmeter.storage import scratch_table
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference, load_reference_tokenizer
from tests.llm.test_jaccard_join import compute_expected_classes

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_produces_expected_output(spark, small_data):
    docs_df = read_table(spark, small_data, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch_table(stage(spark, docs_df, small_data), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(sorted(docs_df.collect()))
    quality_filtered, exact_deduped, near_deduped, mixed = stage_outputs

    retained_ids = {row.doc_id for row in quality_filtered}
    assert all(
        row["doc_id"] in retained_ids
        for row in stored_rows(small_data, "labels")
        if row["quality"]
    )
    assert len(quality_filtered) < len(stored_rows(small_data, "documents"))
    assert exact_deduped == sorted(
        {row.text.encode().lower(): row for row in reversed(quality_filtered)}.values()
    )
    classes = compute_expected_classes([row.text for row in exact_deduped])
    assert near_deduped == [
        row for i, row in enumerate(exact_deduped) if classes[i][1] == i
    ]
    assert len(near_deduped) < len(exact_deduped) < len(quality_filtered)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3

    encodings = encode_with_reference(
        load_reference_tokenizer(), [row.text for row in mixed]
    )
    expected = [
        (row.doc_id, token_ids, len(token_ids))
        for row, token_ids in zip(mixed, encodings)
    ]
    assert_rows_equal(corpus_pipeline.run(spark, small_data), expected)


@pytest.mark.parametrize(
    "name, repeats_left",
    [
        ("quality_classifier", {2}),
        ("exact_dedup", {1}),
        ("ngram_jaccard_join", {1}),
        ("bpe_encoding", {2}),
    ]
    + [("source_mixing", {0, 2, 4, 6})],
)
def test_edge_case_rows(spark, small_data, name, repeats_left):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (6, generate_text(1, 100_000), None)])
    )
    result_df = STAGES[name](spark, docs_df, small_data)
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
    assert sum(row.doc_id == 5 for row in result_df.collect()) in repeats_left


def test_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
