"""Grouping by nearly unique keys, where map-side partial aggregation only wastes memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

# In a hash table, rows take up to ten times their Parquet size.
STORED_BYTES_PER_TASK = 8 * 1024 * 1024
# Rows projected to a single hash are much smaller, so each task can process more input.
HASHED_BYTES_PER_TASK = 64 * 1024 * 1024


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], bytes_per_task: int | None = None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, deriving the partition count from the size of its source files.

    A later grouping by those keys needs no further shuffle, and the number of groups per task stays roughly constant
    as the input grows. If a source's size is unknown, the session's shuffle partition count is used.
    """
    # Spark normalises floating-point keys when it groups, and would then not recognise a partitioning by them.
    keys = [
        key for key in keys if dict(df.dtypes)[key] not in ("float", "double")
    ] or keys
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    if max(source_sizes) >= sql_conf.defaultSizeInBytes():
        return df.repartition(sql_conf.numShufflePartitions(), *keys)
    num_partitions = math.ceil(
        sum(source_sizes) / (bytes_per_task or STORED_BYTES_PER_TASK)
    )
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, num_partitions), *keys
    )


def find_duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 64-bit hashes of ``keys`` that occur more than once in ``df``, for ``split_by_key_hash``."""
    key_hashes = repartition_by_keys(
        df.select(xxhash64(*keys).alias("_digest")), ["_digest"], HASHED_BYTES_PER_TASK
    )
    return key_hashes.groupBy("_digest").count().filter(col("count") > 1).drop("count")
