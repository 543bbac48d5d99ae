"""Replace directories while keeping a backup of their previous contents.

New content is written to a staging directory and then swapped in, so a failed write leaves the previous content
intact. Replaced directories are moved to ``_superseded``, which Spark's readers ignore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from inkmeter.storage import discard, exists, list_paths, make_directory, rename

SUPERSEDED = "_superseded"


def _staging_and_backup_paths(folder: str, name: str) -> tuple[str, str]:
    """Return unique staging and backup paths in ``folder``, avoiding ``=`` as Spark does not hide names with it."""
    name = f"{name.replace('=', '-')}-{uuid.uuid4().hex[:8]}"
    return f"{folder}/_draft-{name}", f"{folder}/{SUPERSEDED}/{name}"


def _swap_folder(
    spark: SparkSession, staging_path: str, path: str, backup_path: str
) -> None:
    if target_existed := exists(spark, path):
        make_directory(spark, backup_path.rpartition("/")[0])
        rename(spark, path, backup_path)
    try:
        rename(spark, staging_path, path)
    except BaseException:
        if target_existed and not exists(spark, path):
            rename(spark, backup_path, path)
        raise


def _swap_partitions(
    spark: SparkSession,
    staging_path: str,
    path: str,
    backup_path: str,
    columns: Sequence[str],
) -> None:
    """Recursively swap staged partitions into ``path``. A new partition and its subpartitions move in one rename."""
    for partition_path in list_paths(spark, f"{staging_path}/{columns[0]}=*"):
        staged, target, backup = (
            f"{folder}/{partition_path.rpartition('/')[2]}"
            for folder in (staging_path, path, backup_path)
        )
        if columns[1:] and exists(spark, target):
            _swap_partitions(spark, staged, target, backup, columns[1:])
        else:
            _swap_folder(spark, staged, target, backup)


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block exits without an error."""
    parent, _, name = path.rstrip("/").rpartition("/")
    staging_path, backup_path = _staging_and_backup_paths(parent or ".", name)
    yield staging_path
    _swap_folder(spark, staging_path, path, backup_path)


@contextmanager
def replacing_partitions(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> Iterator[str]:
    """Yield a staging path, then swap its partitions into ``path`` one at a time, leaving the others unchanged."""
    staging_path, backup_path = _staging_and_backup_paths(path, "partitions")
    yield staging_path
    _swap_partitions(spark, staging_path, path, backup_path, columns)
    discard(spark, staging_path)


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the backups of content in ``folder`` that later writes have replaced."""
    return list_paths(spark, f"{folder}/{SUPERSEDED}/*")
