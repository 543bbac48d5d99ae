"""Store analytics events as daily shards per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_distinct, zeroifnull

from inkmeter.keys import SITE
from inkmeter.periods import DateRange
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.shards import read_date_shards, write_date_shards
from inkmeter.sources.tables import Tables
from inkmeter.storage import create_scratch_dir


def summarize_shards(shards: DataFrame) -> DataFrame:
    """Count events, distinct users and parameter entries per shard and event name."""
    return shards.groupBy(SITE, "table_suffix", "event_name").agg(
        count("*").alias("events"),
        count_distinct("user_pseudo_id").alias("users"),
        zeroifnull(F.sum(array_size("event_params"))).alias("params"),
    )


def analytics_shard_scan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Write all analytics events as shards, then summarize the shards for ``days`` (default: the report week)."""
    shard_dir = output_dir or create_scratch_dir(spark, "shards")
    write_date_shards(
        Tables(spark, data_dir, settings.sites).analytics_events(), shard_dir
    )
    return summarize_shards(
        read_date_shards(spark, shard_dir, days or settings.report_week)
    )
