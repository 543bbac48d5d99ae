"""Queries that run each operator with its production settings on a full table in a data directory.

Results contain hashes instead of text, so that runs can be audited and compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from inkmeter.llm import bpe
from inkmeter.llm.embedding_dedup import EmbeddingDedup
from inkmeter.llm.exact_dedup import ExactDedup
from inkmeter.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from inkmeter.llm.jaccard_join import JaccardJoin
from inkmeter.llm.line_dedup import LineDedup
from inkmeter.llm.mixing import SourceMix
from inkmeter.llm.pii.detection import detect_pii
from inkmeter.llm.pii.kinds import PII_RULES
from inkmeter.llm.quality import QualityModel
from inkmeter.llm.rows import null_to_empty, read_table
from inkmeter.llm.sharding import assign_shards
from inkmeter.operators.ordered import sum_before, with_running_aggregates

VOCABULARY_FILE = "word_bpe_49k.json"
NUM_SHARDS = 16


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return true for a deterministic third of the documents, whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    block_key = struct("unnamed", substring("source", 1, 12))
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], block_key, earlier=sum_before(lit(1))
    )
    return ranked.select("source", (col("earlier") % 3 + 1).alias("weight"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at Jaccard similarity 0.8 on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's base spans of personal data, counted by kind and digested, and all its spans as text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_base_spans(rule.name) for rule in PII_RULES if rule.base),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest id."""
    dedup = ExactDedup(fold_case=True, keep_largest=True)
    groups = dedup.groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(dedup.content(), 256).alias("text_sha256"),
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with at most three repeats."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = SourceMix().plan(docs, build_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on the pages that have article markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return texts.withColumn("n_chars", length("text").cast("long"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, at a cosine similarity threshold of 0.95."""
    return EmbeddingDedup().components(read_table(spark, data_dir, "embeddings"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, co-locating identical texts. Null text counts as empty."""
    text = null_to_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(docs, NUM_SHARDS, size=col("size"), group=col("text_hash"))
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def recurring_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of previously seen lines dropped from each document, and a hash of the remaining text."""
    deduplicated = LineDedup().apply(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the held-out labels."""
    scored = fit_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
