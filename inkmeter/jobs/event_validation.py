"""Validate client events against data quality rules and quarantine the invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from inkmeter.functions.events import is_not_true, has_reader, has_text, is_ad_event
from inkmeter.functions.numbers import safe_ratio
from inkmeter.keys import SITE
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.folders import replacing_folder
from inkmeter.sources.tables import Tables
from inkmeter.storage import create_scratch_dir


def get_validation_rules() -> dict[str, Column]:
    """Return a mapping of rule name to the condition that is true when an event violates the rule."""
    event_time = col("timestamp")
    return {
        "no_user": is_not_true(has_reader()),
        "no_session": is_not_true(has_text("session_id")),
        "no_page_view": is_not_true(has_text("page_view_id")),
        "no_bot_flag": isnull("is_bot"),
        "negative_revenue": col("revenue") < 0,
        "stray_revenue": (col("revenue") != 0) & is_not_true(is_ad_event()),
        "bad_session_start": is_not_true(col("session_start") <= event_time),
        "future_event": event_time > col("received_at"),
    }


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return one row per invalid event, with the rules it violates in a ``broken_rules`` array."""
    violations = [
        when(condition, rule) for rule, condition in get_validation_rules().items()
    ]
    return events.filter(coalesce(*violations).isNotNull()).withColumn(
        "broken_rules", array_compact(array(*violations))
    )


def count_violations(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count violations per site and rule. Only the site column is read from ``events``."""
    violation_counts = (
        quarantine.select(SITE, explode("broken_rules").alias("rule"))
        .groupBy(SITE, "rule")
        .count()
    )
    return (
        events.groupBy(SITE)
        .agg(count("*").alias("events"))
        .withColumn("rule", explode(lit(list(get_validation_rules()))))
        .join(violation_counts, [SITE, "rule"], "left")
        .select(SITE, "rule", zeroifnull("count").alias("violations"), "events")
        .withColumn("violation_rate", safe_ratio("violations", "events"))
    )


def client_events_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``quarantine`` with the invalid events and return violation counts per site and rule."""
    events = Tables(spark, data_dir, settings.sites).client_events()
    path = f"{output_dir or create_scratch_dir(spark, 'validation')}/quarantine"
    invalid_events = find_invalid_events(events)
    with replacing_folder(spark, path) as staging_path:
        invalid_events.write.parquet(staging_path)
    return count_violations(
        events, spark.read.schema(invalid_events.schema).parquet(path)
    )
