"""CLI: ``python -m inkmeter.llm COMMAND INPUT OUTPUT`` reads a Parquet table and writes a new one."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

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
from inkmeter.llm.pii.detection import mask_personal_data
from inkmeter.llm.quality import QualityModel
from inkmeter.llm.rows import null_to_empty
from inkmeter.llm.sharding import assign_shards, write_shards
from inkmeter.session import build_session


def extract(pages: DataFrame, output: str, labelled: str = "") -> None:
    """Replace each page's html with its main text. LABELLED is a training table with html and main_text columns."""
    training_df = (
        pages.sparkSession.read.parquet(labelled)
        if labelled
        else label_by_markup(pages)
    )
    extract_main_text(pages, train_extractor(training_df)).write.parquet(output)


def keep_good(
    docs: DataFrame, output: str, labels: str, min_score: float = 0.5
) -> None:
    """Filter out low-quality documents. LABELS is a table with doc_id and quality (0 or 1) columns."""
    QualityModel.fit(docs, docs.sparkSession.read.parquet(labels)).keep_good(
        docs, min_score
    ).write.parquet(output)


def mask(docs: DataFrame, output: str, min_probability: float = 0.5) -> None:
    """Replace personal data by tags."""
    mask_personal_data(docs, min_probability).write.parquet(output)


def drop_copies(docs: DataFrame, output: str, fold_case: bool = False) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    ExactDedup(fold_case).drop_copies(docs).write.parquet(output)


def drop_near_copies(
    docs: DataFrame, output: str, words: int = 5, threshold: float = 0.8
) -> None:
    """Remove near duplicates by Jaccard similarity of word shingles, keeping one document per cluster."""
    JaccardJoin(words, threshold).drop_near_copies(docs).write.parquet(output)


def drop_lines(
    docs: DataFrame, output: str, min_length: int = 10, min_documents: int = 2
) -> None:
    """Deduplicate lines across documents, keeping each only in the first document that contains it."""
    LineDedup(min_length, min_documents).apply(docs).write.parquet(output)


def link_vectors(embeddings: DataFrame, output: str, threshold: float = 0.95) -> None:
    """Group near-duplicate vectors into connected components and mark one vector per component as kept."""
    EmbeddingDedup(threshold).components(embeddings).write.parquet(output)


def mix(
    docs: DataFrame,
    output: str,
    weights: str,
    scale: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> None:
    """Downsample and upsample documents to match WEIGHTS, a table with source and weight columns."""
    SourceMix(scale, max_repeats, seed).apply(
        docs, docs.sparkSession.read.parquet(weights)
    ).write.parquet(output)


def encode(docs: DataFrame, output: str, vocabulary: str) -> None:
    """Tokenize texts into token_ids. VOCABULARY is a JSON file in the tokenizers library's format."""
    bpe.encode(docs, bpe.Vocabulary.load(vocabulary)).write.parquet(output)


def decode(encoded: DataFrame, output: str, vocabulary: str) -> None:
    """Add the decoded text of each row's token_ids."""
    bpe.decode(encoded, bpe.Vocabulary.load(vocabulary)).write.parquet(output)


def shard(
    docs: DataFrame, output: str, shards: int = 16, group_by: str = "text"
) -> None:
    """Write documents to shards of roughly equal byte size. Rows with the same GROUP_BY column value share a shard."""
    write_shards(
        assign_shards(
            docs, shards, octet_length(null_to_empty("text")) + 1, col(group_by)
        ),
        output,
    )


CLEANING_COMMANDS = (
    extract,
    keep_good,
    mask,
    drop_copies,
    drop_near_copies,
    drop_lines,
    link_vectors,
)
PACKING_COMMANDS = mix, encode, decode, shard


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function above. Parameters after the first two become options."""
    parser = argparse.ArgumentParser(
        prog="inkmeter.llm", description="Prepare a corpus for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for step in (*CLEANING_COMMANDS, *PACKING_COMMANDS):
        subparser = subparsers.add_parser(
            step.__name__.replace("_", "-"), help=step.__doc__, description=step.__doc__
        )
        subparser.set_defaults(step=step)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder for the result")
        for parameter in list(inspect.signature(step).parameters.values())[2:]:
            type_kwargs = (
                {"action": "store_true"}
                if parameter.annotation is bool
                else {"type": parameter.annotation}
            )
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    step = options.pop("step")
    input_df = spark.read.parquet(options.pop("input"))
    step(input_df, **options)
