"""Publish table releases at a stable path, using a manifest that lists the current gzip CSV files in row order.

Each release is written to its own directory and the manifest is replaced last. Consumers therefore always see a
complete release, and can finish reading it while the next one is published.
"""

import json
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from inkmeter import storage
from inkmeter.functions.text import string_array_literal
from inkmeter.operators.ordered import sum_before, with_running_aggregates
from inkmeter.sinks.csv import list_part_files, read_csv_parts, write_csv
from inkmeter.sources.tables import create_empty_df

MANIFEST = "manifest.json"


def publish_release(df: DataFrame, folder: str, release_date: date) -> None:
    """Write ``df`` as a new release in ``folder``, preserving row order, then point the manifest at it."""
    spark = df.sparkSession
    release_dir = f"releases/{release_date}-{uuid.uuid4().hex[:8]}"
    write_csv(df, f"{folder}/{release_dir}", "gzip")
    files = [
        f"{release_dir}/{part}"
        for part in list_part_files(spark, f"{folder}/{release_dir}")
    ]
    manifest = {
        "release_date": release_date.isoformat(),
        "columns": df.columns,
        "files": files,
    }
    storage.write_text(
        spark, f"{folder}/{MANIFEST}", json.dumps(manifest, indent=2), replace=True
    )


def read_release(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current release with its ``release_date`` and 1-based row ``position``; empty if none is published."""
    if not storage.exists(spark, f"{folder}/{MANIFEST}"):
        return create_empty_df(
            spark,
            StructType(
                [*StructType.fromDDL("release_date date, position long"), *schema]
            ),
        )
    manifest = json.loads(storage.read_text(spark, f"{folder}/{MANIFEST}"))
    records = read_csv_parts(
        spark, [f"{folder}/{name}" for name in manifest["files"]], schema
    )
    file_names = string_array_literal(
        [name.rpartition("/")[2] for name in manifest["files"]]
    )
    # Gzip files are not splittable, so one task reads each file and the IDs increase in row order within it.
    sort_keys = {
        "file": array_position(file_names, col("_metadata.file_name")),
        "line": monotonically_increasing_id(),
    }
    indexed = storage.checkpoint_df(records.withColumns(sort_keys))
    numbered = with_running_aggregates(
        indexed, [], list(sort_keys), col("file"), earlier=sum_before(lit(1))
    )
    release_date_col = lit(date.fromisoformat(manifest["release_date"])).alias(
        "release_date"
    )
    return numbered.select(
        release_date_col, (col("earlier") + 1).alias("position"), *schema.names
    )


def superseded_releases(spark: SparkSession, folder: str) -> list[str]:
    """List the release directories that are no newer than the manifest and not referenced by it."""
    published_at = storage.get_modification_time(spark, f"{folder}/{MANIFEST}")
    if published_at is None:
        return []
    referenced = {
        name.split("/")[1]
        for name in json.loads(storage.read_text(spark, f"{folder}/{MANIFEST}"))[
            "files"
        ]
    }
    unreferenced = [
        path
        for path in storage.list_paths(spark, f"{folder}/releases/*")
        if path.split("/")[-1] not in referenced
    ]
    return [
        path
        for path in unreferenced
        if storage.get_modification_time(spark, path) <= published_at
    ]
