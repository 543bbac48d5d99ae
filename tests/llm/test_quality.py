import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, when

from inkmeter.llm.quality import SHARPNESS, QualityModel, compute_term_vectors
from inkmeter.llm.queries import fit_quality_model, is_held_out, quality_scores
from inkmeter.llm.rows import read_table
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    stored_rows,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, medium_data) -> QualityModel:
    return fit_quality_model(spark, medium_data)


def test_held_out_accuracy(spark, large_data):
    labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(large_data, "labels")
    }
    rows = quality_scores(spark, large_data).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95


def test_accuracy_with_few_negative_examples(spark, small_data, medium_data):
    scores_df = fit_quality_model(spark, small_data).score(
        read_table(spark, medium_data, "documents")
    )
    accuracy_expr = avg(
        ((col("score") >= 0.5).cast("int") == col("quality")).cast("int")
    )
    accuracy_by_label_df = (
        scores_df.join(read_table(spark, medium_data, "labels"), "doc_id")
        .groupBy("quality")
        .agg(accuracy_expr)
    )
    assert all(accuracy > 0.95 for _, accuracy in accuracy_by_label_df.collect())


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, small_data, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, small_data, "documents").withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, small_data)
    )


def test_blockwise_knn_scores_match_brute_force(model, small_data):
    texts = [row["text"] for row in stored_rows(small_data, "documents")]
    for text, score in zip(texts, model.vote(pa.array(texts))):
        latent_vector = compute_term_vectors(pa.array([text]))[0] @ model.projection
        similarities = model.examples @ latent_vector / np.linalg.norm(latent_vector)
        is_neighbour = similarities >= sorted(similarities)[-model.neighbours] - 1e-9
        assert score == pytest.approx(
            np.average(
                model.labels[is_neighbour],
                weights=similarities[is_neighbour] ** SHARPNESS,
            ),
            abs=1e-8,
        )


def test_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (6, generate_text(1, 200_000), "a"),
                (7, "Buy " * 90_000, "a"),
            ],
        )
    )
    scores = model.score(docs_df).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in scores if row.score >= 0.5],
    )


def test_fit_caps_examples_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, *((10 + n, generate_text(n, 30), "a") for n in range(40))],
    )
    edge_case_labels_df = table(
        spark,
        [(None, 1), (1, 1), (4, None), (4, 7), (5, 0), (5, 1), (99, 0)],
        LABEL_SCHEMA,
    )
    assert QualityModel.fit(docs_df, edge_case_labels_df).labels.tolist() == [0.5]
    valid_labels_df = table(spark, [(10 + n, n % 2) for n in range(40)], LABEL_SCHEMA)
    assert len(QualityModel.fit(docs_df, valid_labels_df, max_examples=8).examples) == 8


def test_empty_training_set_and_empty_table(spark):
    untrained_model = QualityModel.fit(
        documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert_rows_equal(
        untrained_model.score(documents(spark, ["Some words.", None])),
        [(0, 0.5), (1, 0.0)],
    )
    assert untrained_model.score(documents(spark, [])).collect() == []
