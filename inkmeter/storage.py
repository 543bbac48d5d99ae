"""Hadoop file system helpers and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from inkmeter.session import is_local_mode

CHECKPOINT_OPTION = "spark.checkpoint.dir"

# Materializes a DataFrame to shared storage under a label and reads it back.
StageFn = Callable[[DataFrame, str], DataFrame]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of ``path`` in epoch milliseconds, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _rename_with_overwrite(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file and overwrite the destination, atomically if the file system supports it."""
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _resolve_hadoop_path(
        spark, path
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(hadoop_path, hadoop.Path(new_path), options)


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it exists and ``replace`` is false."""
    if (path_exists := exists(spark, path)) and not replace:
        raise FileExistsError(f"{path} exists already")
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/.{filename}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    (_rename_with_overwrite if path_exists else rename)(spark, temp_path, path)


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for directories created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"could not delete {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_completed_partitions(
    spark: SparkSession, folder: str, column: str
) -> list[str]:
    """Return the values of the ``column=value`` partitions that have their own ``_SUCCESS`` marker."""
    markers = list_paths(spark, f"{folder}/{column}=*/_SUCCESS")
    return [marker.split("/")[-2].removeprefix(f"{column}=") for marker in markers]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_OPTION, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_OPTION} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="inkmeter-")
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create a unique directory under ``parent`` (default: the checkpoint directory), deleted on process exit."""
    path = f"{parent or get_checkpoint_dir(spark)}/inkmeter-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving row order. The result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`checkpoint_df`, but as Parquet, so downstream plans get accurate sizes and column pruning."""
    path = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
