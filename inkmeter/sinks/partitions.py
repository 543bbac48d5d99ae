"""Read and write partitioned Parquet tables."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkmeter.session import session_options
from inkmeter.sinks.folders import replacing_partitions
from inkmeter.sources.tables import create_empty_df
from inkmeter.storage import list_paths

# Each output file has a fixed overhead, so avoid coalescing all small partitions into a single task.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Each write task sorts its rows by partition, so keep input splits small enough to sort in memory.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def write_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str
) -> None:
    """Rebalance and write partitioned Parquet: large partitions are split across tasks, small ones get one file."""
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
        .mode(mode)
    )
    with session_options(df.sparkSession, _SMALL_WRITE_CONF):
        writer.parquet(path)


def append_without_shuffle(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Append rows without a shuffle. Best suited to input files that each span few output partitions."""
    with session_options(df.sparkSession, _SMALL_SPLIT_CONF):
        df.write.partitionBy(*partition_cols).mode("append").parquet(
            path, compression="zstd"
        )


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``."""
    with replacing_partitions(df.sparkSession, path, partition_cols) as staging_path:
        write_partitions(df, staging_path, partition_cols, "error")


def distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the sorted distinct dates in ``df``. Safe to collect, as there is at most one row per day."""
    return sorted(row[0] for row in df.select(date_col).distinct().dropna().collect())


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def list_date_partitions(
    spark: SparkSession, path: str, partition_col: str
) -> dict[date, str]:
    """Map each date to its directory in a table partitioned by ``partition_col``."""
    folders = list_paths(spark, f"{path}/{partition_col}=*")
    return {date.fromisoformat(folder.rpartition("=")[2]): folder for folder in folders}


def read_date_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    schema: StructType | str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read a date-partitioned table, scanning only the partitions for ``days`` if given.

    Returns an empty DataFrame if the table does not exist yet. The result excludes the partition column.
    """
    folders = [
        folder
        for day, folder in list_date_partitions(spark, path, partition_col).items()
        if days is None or day in days
    ]
    return read_folders(spark, folders, schema)
