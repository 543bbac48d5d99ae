import random

import pytest

from inkmeter.llm.jaccard_join import JaccardJoin, choose_bands
from inkmeter.llm.queries import near_copy_classes
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def compute_expected_classes(texts: list[str]) -> dict[int, tuple[int, int]]:
    tokenized_texts = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in tokenized_texts
    ]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return brute_force_components(list(range(len(texts))), is_similar)


def collect_classes(classes_df) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.n_links, row.class_id) for row in classes_df.collect()}


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.999), (1.0, 0.9)]
)
def test_lsh_bands_meet_target_recall(threshold, recall):
    num_bands, rows_per_band = choose_bands(threshold, recall, 192)
    assert (
        num_bands * rows_per_band <= 192
        and 1 - (1 - threshold**rows_per_band) ** num_bands >= recall
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.01, 0.9999, 16)


def test_clusters_chains_and_threshold_cases_match_brute_force(spark):
    rng = random.Random(1)
    words = generate_text(3, 400).split()
    long_text = generate_text(4, 60_000)
    cluster = [
        edited(generate_text(1, 150), rng.randint(0, 3), rng) for _ in range(120)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    shared_passage = [
        f"{generate_text(2, 60)} {generate_text(100 + n, 12)}" for n in range(40)
    ]
    at_threshold = [
        " ".join(generate_text(5, 60).split()[:length]) for length in (54, 44, 35)
    ]
    texts = [
        *cluster,
        *chain,
        *shared_passage,
        *at_threshold,
        long_text,
        edited(long_text, 500, rng),
        "Two words",
        "two\nWORDS",
    ]
    classes_df = JaccardJoin(cell_nodes=16).classes(documents(spark, texts))
    assert collect_classes(classes_df) == compute_expected_classes(texts)


def test_large_near_duplicate_and_shared_passage_groups_scale_linearly(spark):
    """With four nodes per cell, an all-pairs comparison of these texts would need hundreds of millions of tiles."""
    near_duplicate_expr = f"concat('{generate_text(1, 40)} x', id)"
    shared_passage_expr = f"concat('{generate_text(2, 30)} ', concat_ws(' ', transform(sequence(1, 9), n -> concat(id, '-', n))))"
    docs_df = spark.range(80_000).selectExpr(
        "id AS doc_id",
        f"if(id % 2 = 0, {near_duplicate_expr}, {shared_passage_expr}) AS text",
    )
    counts_df = (
        JaccardJoin(cell_nodes=4).classes(docs_df).groupBy("n_links", "kept").count()
    )
    assert_rows_equal(
        counts_df, [(39_999, True, 1), (39_999, False, 39_999), (0, True, 40_000)]
    )


def test_near_duplicates_with_shared_template_match_brute_force(spark):
    """The page-specific suffixes range from well below to well above the difference allowed in a matching pair."""
    rng = random.Random(2)
    template = generate_text(6, 120)
    pages = [f"{template} {generate_text(200 + n, 4 + n)}" for n in range(60)]
    texts = [
        edited(page, rng.randint(0, 3), rng)
        for page in pages
        for _ in range(rng.choice([1, 2, 3, 12]))
    ]
    assert collect_classes(
        JaccardJoin(cell_nodes=8).classes(documents(spark, texts))
    ) == compute_expected_classes(texts)


def test_near_duplicates_with_shared_template_scale_linearly(spark):
    """Every text has a near-duplicate, so none can simply be pruned from the template's LSH buckets."""
    pair_suffix_expr = (
        "concat_ws(' ', transform(sequence(1, 12), n -> concat(id div 2, '-', n)))"
    )
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        f"concat('{generate_text(2, 30)} ', {pair_suffix_expr}, ' v', id) AS text",
    )
    classes_df = JaccardJoin(cell_nodes=4).classes(docs_df)
    counts_df = (
        classes_df.selectExpr("n_links", "doc_id - class_id AS distance")
        .groupBy("n_links", "distance")
        .count()
    )
    assert_rows_equal(counts_df, [(1, 0, 20_000), (1, 1, 20_000)])


def test_sample_data_matches_brute_force(spark, small_data):
    rows = sorted(stored_rows(small_data, "documents"), key=lambda row: row["doc_id"])
    assert collect_classes(
        near_copy_classes(spark, small_data)
    ) == compute_expected_classes([row["text"] for row in rows])


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, EDGE_CASE_ROWS[3][1], "b")])
    )
    unmatched_rows = [(doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, None, 4, 4)]
    matched_rows = [
        (5, 5, 1, True),
        (5, 5, 1, True),
        (9, 9, 1, True),
        (None, 9, 1, False),
    ]
    assert_rows_equal(JaccardJoin().classes(docs_df), unmatched_rows + matched_rows)


def test_empty_table(spark):
    assert JaccardJoin().classes(documents(spark, [])).collect() == []
