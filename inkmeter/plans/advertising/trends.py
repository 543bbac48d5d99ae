"""Weekly ad revenue trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, signum

from inkmeter.functions.dates import local_day, week_start
from inkmeter.functions.events import is_human, total_ad_revenue
from inkmeter.functions.numbers import MONEY_SCALE, to_money_units, trend_label
from inkmeter.keys import SITE
from inkmeter.operators.baselines import with_weekly_baseline
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables


def compute_weekly_revenue_trend(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ad revenue and its trend for each site and local week with human events.

    An increase gives a positive percent change even if refunds made the baseline negative.
    """
    week = week_start(local_day("timestamp", settings.clock)).alias("week_start")
    weekly_revenue = (
        events.filter(is_human())
        .groupBy(SITE, week)
        .agg(to_money_units(total_ad_revenue()).alias("units"))
    )
    trends = with_weekly_baseline(
        weekly_revenue,
        [SITE],
        "week_start",
        "units",
        settings.lookback,
        settings.threshold_pct,
    )
    percent_change = col("percent_change") * signum("baseline") + 0.0
    return trends.select(
        SITE,
        "week_start",
        (col("units") / MONEY_SCALE + 0.0).alias("revenue"),
        (col("baseline") / MONEY_SCALE + 0.0).alias("baseline"),
        "baseline_weeks",
        percent_change.alias("percent_change"),
        trend_label(percent_change, settings.threshold_pct).alias("trend"),
    )


def weekly_revenue_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare ad revenue for every site and historical week with the mean of the previous four weeks."""
    return compute_weekly_revenue_trend(
        Tables(spark, data_dir, settings.sites).client_events(), settings
    )
