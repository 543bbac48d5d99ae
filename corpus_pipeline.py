"""Build a tokenized corpus from raw documents: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema.
Null ids, sources and other columns pass through, long texts are not truncated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from inkmeter.llm import bpe
from inkmeter.llm.exact_dedup import ExactDedup
from inkmeter.llm.jaccard_join import JaccardJoin
from inkmeter.llm.mixing import SourceMix
from inkmeter.llm.queries import (
    build_cyclic_weights,
    fit_quality_model,
    load_vocabulary,
)
from inkmeter.llm.rows import read_table
from inkmeter.storage import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are preserved.
    """
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null text is treated as empty."""
    return ExactDedup(fold_case=True).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each one yields zero to three rows with the same id."""
    return SourceMix().apply(docs, build_cyclic_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, into ``token_ids`` and ``n_tokens``. Null text has no tokens."""
    return bpe.encode(docs, load_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
