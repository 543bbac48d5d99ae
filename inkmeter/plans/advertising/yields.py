"""Ad yield metrics: yield by ad load, rate card variance and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    size,
    transform,
    unix_date,
    when,
)

from inkmeter.functions.dates import utc_day, week_start
from inkmeter.functions.events import (
    has_text,
    is_ad_click,
    is_ad_impression,
    is_human,
    is_paid_impression,
    total_ad_revenue,
)
from inkmeter.functions.numbers import (
    array_median,
    mean_per_thousand,
    money_sum,
    per_thousand,
    safe_ratio,
)
from inkmeter.keys import PAGE_VIEW_KEY, SITE
from inkmeter.plans.roi.table import with_site_rate
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables


def yield_by_ad_load(events: DataFrame) -> DataFrame:
    """Aggregate yield by site and ad load, the number of ad impressions in a page view (possibly 0)."""
    page_views = (
        events.filter(is_human() & has_text("page_view_id"))
        .groupBy(*PAGE_VIEW_KEY)
        .agg(
            count_if(is_ad_impression()).alias("ad_load"),
            bool_or(is_ad_click()).alias("clicked"),
            count_if(is_paid_impression()).alias("paid"),
            total_ad_revenue().alias("revenue"),
        )
    )
    return (
        page_views.groupBy(SITE, "ad_load")
        .agg(
            count("*").alias("page_views"),
            count_if("clicked").alias("clicked_page_views"),
            F.sum("paid").alias("paid_impressions"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("page_rpm", per_thousand("revenue", "page_views"))
    )


def ad_load_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue and page RPM for each site and ad load."""
    return yield_by_ad_load(Tables(spark, data_dir, settings.sites).client_events())


def compare_with_rate_card(
    events: DataFrame, site_settings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare realized and rate card eCPM per site and UTC week with impressions, including sites without a rate."""
    weekly_yield = (
        events.filter(is_human() & is_ad_impression())
        .groupBy(SITE, week_start(utc_day()).alias("week_start"))
        .agg(
            count("*").alias("impressions"),
            count_if(is_paid_impression()).alias("paid_impressions"),
            (count_if(is_paid_impression()) / count("*")).alias("fill_rate"),
            money_sum(when(is_paid_impression(), col("revenue"))).alias("paid_revenue"),
        )
        .withColumn("realized_ecpm", per_thousand("paid_revenue", "paid_impressions"))
    )
    return (
        with_site_rate(weekly_yield, site_settings, settings, "card_ecpm")
        .withColumn("card_revenue", col("paid_impressions") * col("card_ecpm") / 1000)
        .withColumn("realized_to_card", safe_ratio("paid_revenue", "card_revenue"))
    )


def rate_card_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's weekly realized revenue from paid impressions compared with its rate card."""
    tables = Tables(spark, data_dir, settings.sites)
    return compare_with_rate_card(
        tables.client_events(), tables.site_settings(), settings
    )


def flag_yield_anomalies(
    events: DataFrame,
    history_days: int = 14,
    min_history: int = 7,
    mad_multiplier: float = 5.0,
) -> DataFrame:
    """Classify daily eCPM using the trailing median and median absolute deviation, which are robust to outliers."""
    trailing_window = (
        Window.partitionBy(SITE)
        .orderBy(unix_date("day"))
        .rangeBetween(-history_days, -1)
    )
    deviation = col("ecpm") - col("median_ecpm")
    threshold = col("mad") * mad_multiplier
    anomaly = (
        when(threshold.isNull(), "unknown")
        .when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return (
        events.filter(is_human() & is_ad_impression())
        .groupBy(SITE, utc_day().alias("day"))
        .agg(
            count("*").alias("impressions"), mean_per_thousand("revenue").alias("ecpm")
        )
        .withColumn("history", collect_list("ecpm").over(trailing_window))
        .withColumn(
            "median_ecpm",
            when(size("history") >= min_history, array_median(col("history"))),
        )
        .withColumn(
            "mad",
            array_median(
                transform("history", lambda ecpm: F.abs(ecpm - col("median_ecpm")))
            ),
        )
        .withColumn("anomaly", anomaly)
        .drop("history")
    )


def ad_yield_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily eCPM per site, flagging anomalies relative to the previous two weeks."""
    return flag_yield_anomalies(Tables(spark, data_dir, settings.sites).client_events())
