"""Analytics events stored as one shard per site and day: ``site=FOLDER/table_suffix=YYYYMMDD``.

``FOLDER`` is the site's :func:`~inkmeter.functions.text.site_folder`. The rows retain the original site name, so a
shard directory can also serve as ``analytics_events.parquet`` in a data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from inkmeter.functions.text import site_folder
from inkmeter.keys import SITE
from inkmeter.periods import DateRange, shard_suffix
from inkmeter.sinks.partitions import replace_partitions
from inkmeter.sources.schemas import (
    ANALYTICS_EVENTS,
    SourceValidationError,
    conform_to_schema,
    schema_to_ddl,
)
from inkmeter.sources.tables import create_empty_df
from inkmeter.storage import exists, list_paths

_PARTITION_SCHEMA = {"site": "string", "table_suffix": "string"}


def write_date_shards(analytics: DataFrame, folder: str) -> None:
    """Overwrite the shards present in ``analytics``, leaving all other shards unchanged."""
    partition_cols = {
        "site": site_folder(SITE),
        "table_suffix": date_format("event_date", "yyyyMMdd"),
    }
    replace_partitions(
        conform_to_schema(analytics, ANALYTICS_EVENTS).withColumns(partition_cols),
        folder,
        list(_PARTITION_SCHEMA),
    )


def read_date_shards(spark: SparkSession, folder: str, days: DateRange) -> DataFrame:
    """Read the shards for ``days``, including each row's site, date and ``table_suffix``.

    Shards outside the range are never listed, and days without a shard are skipped.
    """
    if not exists(spark, folder):
        raise SourceValidationError(f"no shards were found at {folder}")
    schema = schema_to_ddl({**ANALYTICS_EVENTS, **_PARTITION_SCHEMA})
    shard_glob = (
        f"{folder}/site=*/table_suffix={{{','.join(map(shard_suffix, days.days()))}}}"
    )
    if shard_paths := list_paths(spark, shard_glob):
        return (
            spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*shard_paths)
            .drop("site")
        )
    return create_empty_df(spark, schema).drop("site")
