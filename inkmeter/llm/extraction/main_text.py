"""Train the tree CRF on labelled pages and extract the main text from HTML in a single pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from inkmeter.llm.batches import as_matrix, list_array, map_column, python_values
from inkmeter.llm.extraction.features import PRIOR_WEIGHTS, PageBatch
from inkmeter.llm.extraction.tree_model import (
    TreeFeatures,
    Forest,
    fit_weights,
    compute_marginals,
)
from inkmeter.llm.rows import bounded_sample, null_to_empty
from inkmeter.storage import scratch_table

MAX_TRAINING_PAGES = 400

NODES_SCHEMA = "rise long, depth long, label boolean, features array<double>, edge_features array<double>"


def label_by_markup(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Return weakly labelled ``html`` and ``main_text`` rows for sampled pages whose markup identifies the article."""

    def label_batch(htmls: pa.Array) -> list[pa.Array]:
        page_batch = PageBatch(python_values(htmls))
        return [
            htmls,
            pa.array(page_batch.joined(page_batch.marked_content()), pa.string()),
        ]

    sample_df = bounded_sample(pages, id_column, max_pages).select(
        null_to_empty(html_column).alias("html")
    )
    labelled_df = map_column(
        sample_df, "html", label_batch, "html string, main_text string"
    )
    return scratch_table(labelled_df.filter(col("main_text") != ""), "labelled-pages")


def _build_training_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each page's nodes with and without semantic markup, so the model also learns to handle pages lacking it."""
    for batch in batches:
        for html, main_text in zip(*map(python_values, batch.columns)):
            page = PageBatch([html])
            labels, positions = page.labels([main_text]), np.arange(len(page.texts) + 1)
            for tree_features in (page.evidence(), page.evidence(hide_markup=True)):
                matrices = (tree_features.features, tree_features.edge_features)
                columns = [
                    positions[:-1] - page.forest.parents,
                    page.forest.depths,
                    labels,
                ]
                columns += [
                    list_array(positions * matrix.shape[1], matrix.ravel())
                    for matrix in matrices
                ]
                yield pa.record_batch(
                    columns, ["rise", "depth", "label", "features", "edge_features"]
                )


def train_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES, firmness: float = 0.5
) -> np.ndarray:
    """Fit the model weights on at most ``max_pages`` rows of ``html`` and ``main_text``.

    Blocks in ``main_text`` are separated by blank lines. Rows with a null are ignored, and the prior weights are
    returned if no rows remain. ``firmness`` is the L2 regularization strength toward that prior. It is scaled by
    the page count because sites reuse layouts, and a large sample of a few layouts must not override the prior.
    """
    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), "html", max_pages
    )
    nodes = sample_df.mapInArrow(_build_training_nodes, NODES_SCHEMA).toArrow()
    if not len(nodes):
        return PRIOR_WEIGHTS
    forest = Forest(
        np.arange(len(nodes)) - nodes["rise"].to_numpy(), nodes["depth"].to_numpy()
    )
    tree_features = TreeFeatures(
        forest, as_matrix(nodes["features"]), as_matrix(nodes["edge_features"])
    )
    l2_penalty = firmness * np.count_nonzero(forest.depths == 0)
    return fit_weights(
        tree_features, nodes["label"].to_numpy(), PRIOR_WEIGHTS, l2_penalty
    )


def extract_main_text(
    pages: DataFrame,
    weights: np.ndarray,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Replace ``html_column`` with the extracted main text in ``text_column``, overwriting any column of that name.

    The main text consists of the blocks with a content probability above 0.5, in document order and separated by
    blank lines. Character references are decoded, and whitespace within a block is collapsed to a single space.
    Pages are parsed in full regardless of size or depth, and malformed markup is tolerated. Null or empty HTML
    yields an empty string. Rows are processed independently, so nulls and duplicates in other columns pass
    through, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        page_batch = PageBatch(python_values(htmls))
        content_probs, _, _ = compute_marginals(page_batch.evidence(), weights)
        return [pa.array(page_batch.joined(content_probs > 0.5), pa.string())]

    input_df = pages.withColumn(text_column, null_to_empty(html_column)).drop(
        *{html_column} - {text_column}
    )
    return map_column(input_df, text_column, extract_batch, f"`{text_column}` string")
