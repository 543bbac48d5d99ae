"""Test that each full-table query returns its documented schema and one row per input row when values are null."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from inkmeter.llm import queries
from inkmeter.llm.rows import read_table

EXPECTED_SCHEMAS = {
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.near_copy_classes: "doc_id bigint, class_id bigint, n_links bigint, kept boolean",
    queries.personal_data_report: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,"
    " base_sha256 string, spans string",
    queries.exact_copy_groups: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.source_mix_plan: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint,"
    " source string, copies bigint",
    queries.page_main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.embedding_components: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.shard_layout: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
    " grown_shard int",
    queries.recurring_line_report: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def results(spark, small_data, tmp_path_factory):
    """Run the queries concurrently on three-row tables with null non-ID columns; yield (schema, rows) futures by query."""
    data_dir = str(tmp_path_factory.mktemp("nulls"))
    for name in ("documents", "pages", "embeddings", "labels"):
        (id_column, _), *other_columns = read_table(spark, small_data, name).dtypes
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in other_columns
        )
        spark.range(3, numPartitions=1).selectExpr(
            f"id AS {id_column}", *null_exprs
        ).write.parquet(f"{data_dir}/{name}.parquet")

    def run_query(query) -> tuple[str, list]:
        result_df = query(spark.newSession(), data_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_schema_and_row_ids_with_null_input(results, query):
    schema, rows = results[query].result()
    assert schema == EXPECTED_SCHEMAS[query] and sorted(row[0] for row in rows) == [
        0,
        1,
        2,
    ]
