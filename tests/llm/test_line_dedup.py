import numpy as np
import pytest
from pyspark.sql.functions import sha2

from inkmeter.llm.line_dedup import LineDedup
from inkmeter.llm.perfect_hash import PerfectHash
from inkmeter.llm.queries import recurring_line_report
from inkmeter.llm.rows import read_table
from inkmeter.sqltext import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal, run_duckdb_query
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "dedup",
    [LineDedup(shard_keys=40), LineDedup(shard_keys=40, broadcast_bytes=-1)],
    ids=["broadcast", "routed"],
)


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(977)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([7, 7], np.uint64))


def test_report_matches_sql(spark, medium_data):
    assert_matches_sql(
        recurring_line_report(spark, medium_data),
        medium_data,
        load_sql("recurring_line_report"),
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_sharded_index_matches_sql(spark, small_data, dedup):
    deduped_df = dedup.apply(read_table(spark, small_data, "documents"))
    expected = run_duckdb_query(
        small_data, load_sql("recurring_line_report")
    ).fetchall()
    assert_rows_equal(
        deduped_df.select("doc_id", "n_lines", "n_dropped", sha2("text", 256)), expected
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_key_normalization_line_ownership_and_edge_case_rows(spark, dedup):
    long_line = "z" * 1_500_000
    first_text = f"Ten chars!\nten chars!\nnine char\nÉcole du soir\n😀😀😀😀😀😀😀😀😀\n{long_line}"
    second_text = f"\t TEN CHARS!\r\nnine char\nécole du soir\n\n😀😀😀😀😀😀😀😀😀\nten chars!\n{long_line}"
    rows = [
        *EDGE_CASE_ROWS,
        (20, first_text, "a"),
        (21, second_text, "a"),
        (22, "ten chars!", "a"),
        (23, EDGE_CASE_ROWS[3][1], "a"),
    ]
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text, _ in rows
    ]
    expected[3] = (None, "", 1, 1)
    expected[-3:-1] = [
        (21, "nine char\nécole du soir\n\n😀😀😀😀😀😀😀😀😀", 7, 3),
        (22, "", 1, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = dedup.apply(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_deduplicates_document_with_many_lines(spark):
    text = "\n".join(f"line number {i}" for i in range(200_000))
    deduped_df = LineDedup().apply(documents(spark, [text, f"{text}\nlast"]))
    assert_rows_equal(
        deduped_df.drop("source"),
        [(0, text, 200_000, 0), (1, "last", 200_001, 200_000)],
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_empty_table_and_empty_index(spark, dedup):
    assert dedup.apply(documents(spark, [])).collect() == []
    assert_rows_equal(
        dedup.apply(documents(spark, ["short"])), [(0, "short", "a", 1, 0)]
    )
