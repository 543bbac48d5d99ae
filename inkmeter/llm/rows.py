"""Helpers for reading, keying, sampling and joining the rows of a corpus."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.storage import scratch_table

SAMPLE_HASH_RANGE = 1 << 53


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key(id_column: str, *content_cols: Column | str) -> Column:
    """Build a non-null composite ``key`` that distinguishes rows even when ids are null or duplicated.

    Keys sort by ``key.id``, nulls last. Rows share a key only if both their id and content match.
    """
    fields = (
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(*content_cols).alias("content"),
    )
    return struct(*fields).alias("key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def materialize_packed_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialize to a scratch table, storing ``row`` fields by position because Parquet rejects duplicate names."""
    row_schema = df.schema["row"].dataType.toNullable()
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(row_schema)]
    )
    materialized = scratch_table(
        df.withColumn("row", col("row").cast(positional_schema)), label
    )
    return materialized.withColumn("row", col("row").cast(row_schema))


def join_decisions(
    df: DataFrame, decisions: DataFrame, how: str = "inner", key: str = "key"
) -> DataFrame:
    """Join narrow ``decisions`` to wide ``df`` on ``key``. No text is shuffled if ``decisions`` can be broadcast."""
    return skew_join(
        df, broadcast_if_small(scratch_table(decisions, "decisions")), [key], how
    )


def bounded_sample(df: DataFrame, sample_key: Column | str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``sample_key``, deterministically across runs and partitionings.

    A pre-filter keeps about twice that many rows, so task output does not grow with the table.
    """
    sample_hash = pmod(xxhash64(sample_key), lit(SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 20) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )
