"""CSV exports. Each is a directory of part files, written in parallel and listed in row order in ``_manifest``.

An export is written to a staging directory and then swapped in, so a failed run leaves the previous export intact.
Replaced exports are moved to ``_superseded`` for a retention job to delete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkmeter.sinks.folders import replacing_folder
from inkmeter.sources.schemas import SourceValidationError
from inkmeter.storage import exists, list_paths, write_text

MANIFEST = "_manifest"

# UTF-8 with a header, quotes escaped by doubling, whitespace preserved, and empty fields for nulls and empty strings.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ExportTargets:
    """Output paths of an export: a snapshot per run date, the latest copy and an optional published copy."""

    dated: str
    latest: str
    published: str | None = None

    def __iter__(self) -> Iterator[tuple[str, str]]:
        return ((target, path) for target, path in vars(self).items() if path)


def write_csv(rows: DataFrame, path: str, compression: str) -> None:
    """Write CSV part files to a new directory."""
    # Casting to string emits fractional seconds only when non-zero, which no single CSV timestamp format does.
    timestamp_cols = {
        name: rows[name].cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    rows.withColumns(timestamp_cols).write.options(
        **_CSV_OPTIONS, compression=compression
    ).csv(path)


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the part files in a directory, in row order."""
    file_names = [
        part_path.rpartition("/")[2]
        for part_path in list_paths(spark, f"{path}/part-*")
    ]
    return sorted(
        file_names, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )


def _export(rows: DataFrame, path: str, compression: str) -> None:
    spark = rows.sparkSession
    with replacing_folder(spark, path) as staging_path:
        write_csv(rows, staging_path, compression)
        write_text(
            spark,
            f"{staging_path}/{MANIFEST}",
            "".join(f"{part}\n" for part in list_part_files(spark, staging_path)),
        )


def sink_csv_snapshot(rows: DataFrame, path: str) -> None:
    """Write uncompressed CSV, replacing any existing export at ``path``."""
    _export(rows, path, "none")


def sink_csv_gzip(rows: DataFrame, path: str) -> None:
    """Write gzip-compressed CSV, replacing any existing export at ``path``."""
    _export(rows, path, "gzip")


def export_to_targets(rows: DataFrame, targets: ExportTargets) -> None:
    """Write ``rows`` to all targets. Callers should checkpoint ``rows`` first to avoid recomputation."""
    sink_csv_snapshot(rows, targets.dated)
    for path in filter(None, (targets.latest, targets.published)):
        sink_csv_gzip(rows, path)


def read_csv_parts(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(list(paths))
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a completed export, either uncompressed or gzip-compressed."""
    if not exists(spark, f"{path}/_SUCCESS"):
        raise SourceValidationError(f"there is no finished export at {path}")
    return read_csv_parts(spark, [path], schema)
