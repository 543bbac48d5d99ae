"""Detection of bots missed by the tracker's bot flag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from inkmeter.functions.dates import MICROSECOND
from inkmeter.functions.events import has_reader, is_human, is_page_impression
from inkmeter.operators.ordered import with_forward_window
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

BURST_WINDOW = timedelta(minutes=1) - MICROSECOND


def detect_page_load_bursts(events: DataFrame, burst_threshold: int = 6) -> DataFrame:
    """Find each user's peak page loads in a sliding one-minute window across all sites, and its first occurrence."""
    loads = (
        events.filter(is_human() & is_page_impression() & has_reader())
        .select("user_id", "timestamp")
        .distinct()
    )
    bursts = with_forward_window(
        loads, ["user_id"], "timestamp", BURST_WINDOW, {"burst": lit(1)}
    )
    return bursts.groupBy("user_id").agg(
        count("*").alias("page_loads"),
        F.max("burst").alias("peak_per_minute"),
        F.min(struct(-col("burst"), "timestamp"))["timestamp"].alias("peak_start"),
        (F.max("burst") >= burst_threshold).alias("suspected"),
    )


def unflagged_bot_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the peak page load rate of each user marked as human; six or more per minute suggests a bot."""
    return detect_page_load_bursts(
        Tables(spark, data_dir, settings.sites).client_events()
    )
