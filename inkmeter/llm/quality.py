"""Score text quality by weighted k-nearest-neighbour voting over labelled examples in a latent semantic space.

Each text is a bag of terms from four families: words, word shapes, bigram repeat distances and text length.
The families are normalised separately so that each contributes, weighted by inverse document frequency and
projected onto the top singular vectors of the examples. The example vectors are broadcast, and every
document is compared with all of them in blocks, in a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from inkmeter.llm.batches import (
    Words,
    compute_column,
    list_array,
    map_column,
    set_default_arrow_batch_size,
    offsets_to_segment_ids,
    mix64,
)
from inkmeter.llm.rows import bounded_sample, null_to_empty
from inkmeter.storage import scratch_table

NUM_WORD_TERMS = 1024
# The character classes are upper case, lower case, digit, one of these punctuation marks, and other.
PUNCTUATION_MARKS = [".", ",", ";", ":", "?", "'", '"', "(", ")"]
NUM_CHARACTER_CLASSES = 5
# Number of log2 bins for word lengths, repeat distances and text lengths.
LENGTH_STEPS = 6
DISTANCE_STEPS = 10
SIZE_STEPS = 8
NUM_SHAPE_TERMS = NUM_CHARACTER_CLASSES**2 * 2 * LENGTH_STEPS
# Term count and weight of each family: words, shapes, repeat distances, text length.
TERM_FAMILIES = (
    (NUM_WORD_TERMS, 1.0),
    (NUM_SHAPE_TERMS, 1.0),
    (DISTANCE_STEPS, 1.0),
    (SIZE_STEPS, 0.25),
)
NUM_TERMS = sum(num_terms for num_terms, _ in TERM_FAMILIES)

FITTING_ROWS, PRODUCT_ROWS = 512, 128
# Votes are weighted by cosine similarity to this power, so a few close examples of a rare kind beat many distant ones.
SHARPNESS = 8
# Similarities and scores are compared to this many decimals, so floating-point summation order has no effect.
DECIMALS = 9


def _log2_bins(values: np.ndarray, num_bins: int) -> np.ndarray:
    return np.minimum(np.frexp(values)[1], num_bins - 1)


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = (
        pc.utf8_is_upper(characters),
        pc.utf8_is_alpha(characters),
        pc.utf8_is_digit(characters),
    )
    return np.select(
        [
            *map(_to_numpy_mask, masks),
            _to_numpy_mask(pc.is_in(characters, pa.array(PUNCTUATION_MARKS))),
        ],
        [0, 1, 2, 3],
        4,
    )


def _word_shape_terms(words: pa.Array) -> np.ndarray:
    """Encode each word's first and last character class, all-caps flag and length bin as a term id."""
    first_class = _classify_characters(pc.utf8_slice_codeunits(words, 0, 1))
    last_class = _classify_characters(pc.utf8_slice_codeunits(words, -1))
    shape_ids = (first_class * NUM_CHARACTER_CLASSES + last_class) * 2 + _to_numpy_mask(
        pc.utf8_is_upper(words)
    )
    return shape_ids * LENGTH_STEPS + _log2_bins(
        pc.utf8_length(words).to_numpy(), LENGTH_STEPS
    )


def _bigram_repeat_distances(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the distance in words to each bigram's previous occurrence in the same text, or 0 if there is none."""
    has_previous = np.diff(text_ids, prepend=-1) == 0
    bigram_hashes = (
        mix64(hashes + text_ids.astype(np.uint64)) + np.roll(hashes, 1) * has_previous
    )
    codes = (
        pa.array(bigram_hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
    distances = np.zeros(len(codes), np.int64)
    distances[sorted_keys[1:] & 0xFFFFFFFF] = np.where(
        np.diff(sorted_keys >> 32) == 0, np.diff(sorted_keys), 0
    )
    return distances


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_TERMS`` weights per text: square roots of within-family term frequencies, times family weight."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    lengths = np.diff(words.offsets)
    occurrences = [
        (text_ids, (hashes % NUM_WORD_TERMS).astype(np.int64)),
        (text_ids, _word_shape_terms(words.distinct)[words.codes]),
        (
            text_ids,
            _log2_bins(_bigram_repeat_distances(hashes, text_ids), DISTANCE_STEPS),
        ),
        (np.flatnonzero(lengths), _log2_bins(lengths[lengths > 0], SIZE_STEPS)),
    ]
    family_vectors = []
    for (num_terms, weight), (row_ids, term_ids) in zip(TERM_FAMILIES, occurrences):
        counts = np.bincount(
            row_ids * num_terms + term_ids, minlength=len(texts) * num_terms
        ).reshape(len(texts), num_terms)
        family_vectors.append(
            weight * np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))
        )
    return np.hstack(family_vectors)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the ``projection`` into the latent space, and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 6000,
        dimensions: int = 48,
        neighbours: int = 15,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "QualityModel":
        """Fit on at most ``max_examples`` documents labelled 0 or 1, sampled by a hash of their ids.

        This limit bounds all data that is collected and broadcast. Other label values and labels with no matching
        document are ignored. Duplicate ids use their mean label and their lexicographically smallest text.
        """
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        doc_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        doc_labels = (
            doc_labels.filter(col("label").isin(0.0, 1.0))
            .groupBy("id")
            .agg(avg("label").alias("label"))
        )
        matched_labels = scratch_table(
            doc_labels.join(texts.select("id").distinct(), "id"), "labels"
        )
        train_docs = texts.join(
            broadcast(bounded_sample(matched_labels, "id", max_examples)), "id"
        )
        train_docs = train_docs.groupBy("id", "label").agg(
            null_to_empty(F.min("text")).alias("text")
        )

        def vectorise(batch: pa.Array) -> list[pa.Array]:
            return [
                list_array(
                    NUM_TERMS * np.arange(len(batch) + 1),
                    compute_term_vectors(batch).astype(np.float32).ravel(),
                )
            ]

        sample = (
            map_column(train_docs, "text", vectorise, "terms array<float>")
            .toArrow()
            .sort_by("id")
        )
        term_vectors = (
            pc.list_flatten(sample["terms"]).to_numpy().reshape(-1, NUM_TERMS)
        )
        has_words = term_vectors.any(axis=1)
        idf = 1 + np.log(
            (1 + has_words.sum()) / (1 + np.count_nonzero(term_vectors, axis=0))
        )
        gram_matrix = np.zeros((NUM_TERMS, NUM_TERMS))
        blocks = np.array_split(term_vectors, len(term_vectors) // FITTING_ROWS + 1)
        for tfidf in (_normalize_rows(block * idf) for block in blocks):
            gram_matrix += tfidf.T @ tfidf
        projection = (
            idf[:, None] * np.linalg.eigh(gram_matrix).eigenvectors[:, -dimensions:]
        )
        examples = np.vstack([_normalize_rows(block @ projection) for block in blocks])
        return cls(
            projection,
            examples[has_words],
            sample["label"].to_numpy()[has_words],
            neighbours,
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours, including ties for k-th."""
        term_vectors = compute_term_vectors(texts)
        embeddings = _normalize_rows(term_vectors @ self.projection)
        scores = np.full(len(texts), 0.5)
        for start in range(0, len(texts) if len(self.labels) else 0, PRODUCT_ROWS):
            similarities = embeddings[start : start + PRODUCT_ROWS] @ self.examples.T
            kth_index = max(len(self.labels) - self.neighbours, 0)
            threshold = (
                np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
                - 10.0**-DECIMALS
            )
            row_ids, neighbour_ids = np.nonzero(similarities > threshold.clip(min=0))
            weights = similarities[row_ids, neighbour_ids] ** SHARPNESS
            total_weight = np.bincount(row_ids, weights, len(similarities))
            positive_weight = np.bincount(
                row_ids, weights * self.labels[neighbour_ids], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + PRODUCT_ROWS],
                where=total_weight > 0,
            )
        return np.where(term_vectors.any(axis=1), scores.round(DECIMALS), 0.0)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and a ``score`` from 0 to 1, computed from the full text and no other column.

        Null, empty or blank text scores 0. Other text scores 0.5 if no example is similar to it, or the model has
        no examples. Null ids and duplicate rows are preserved, and empty input returns no rows.
        """
        return docs.select(
            id_column, self._score_column(docs, text_column).alias("score")
        )

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving duplicates and all columns."""
        return docs.filter(self._score_column(docs, text_column) >= min_score)

    def _score_column(self, docs: DataFrame, text_column: str) -> Column:
        set_default_arrow_batch_size(docs.sparkSession)
        broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(self))
        return compute_column(
            null_to_empty(text_column),
            lambda texts: QualityModel(**broadcast_fields.value).vote(texts),
            "double",
        )
