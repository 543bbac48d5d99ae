import pytest
from pyspark.sql.functions import length, lit

from inkmeter.llm.exact_dedup import ExactDedup, md5_bytes
from inkmeter.llm.queries import exact_copy_groups
from inkmeter.sqltext import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_sample_data_matches_sql(spark, medium_data):
    assert_matches_sql(
        exact_copy_groups(spark, medium_data),
        medium_data,
        load_sql("exact_copy_groups"),
    )


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, length], ids=["strong", "colliding"]
)
def test_folds_ascii_case_only_and_resolves_hash_collisions(spark, content_hash):
    long_text = generate_text(1, 200_000)
    docs_df = documents(
        spark,
        [
            "Éa",
            "ÉA",
            "éa",
            "ab",
            "AB",
            "ba",
            long_text + "x",
            long_text + "y",
            long_text.upper() + "X",
        ],
    )
    groups_df = ExactDedup(
        fold_case=True, keep_largest=True, content_hash=content_hash
    ).groups(docs_df)
    expected = [
        (0, 1, 2),
        (1, 1, 2),
        (2, 2, 1),
        (3, 4, 2),
        (4, 4, 2),
        (5, 5, 1),
        (6, 8, 2),
        (7, 7, 1),
        (8, 8, 2),
    ]
    assert_rows_equal(groups_df.select("doc_id", "keep_id", "group_size"), expected)


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "kept", lit("replaced")
    )
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, 1, 3, False),
        (3, 3, 1, True),
        (None, None, 1, True),
    ]
    expected += 2 * [(4, 4, 1, True), (5, 5, 2, True)]
    assert_rows_equal(
        ExactDedup().groups(docs_df).select("doc_id", "keep_id", "group_size", "kept"),
        expected,
    )


@pytest.mark.parametrize("keep_largest, empty_keeper", [(False, 0), (True, 1)])
def test_keeps_exactly_one_row_per_text(spark, keep_largest, empty_keeper):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = ExactDedup(keep_largest=keep_largest).drop_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "source"),
        [EDGE_CASE_ROWS[i] for i in (empty_keeper, 2, 3, 5, 6, 7)],
    )


def test_empty_table(spark):
    assert ExactDedup().groups(documents(spark, [])).collect() == []
