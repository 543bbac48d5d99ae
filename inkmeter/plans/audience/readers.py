"""Unique reader metrics: active users, cohort retention, audience overlap and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from inkmeter.functions.dates import local_day, week_start
from inkmeter.functions.events import has_reader, is_human, total_ad_revenue
from inkmeter.functions.numbers import money_sum, safe_ratio
from inkmeter.keys import SITE
from inkmeter.operators.joins import broadcast_if_small
from inkmeter.periods import LocalClock
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

READER_KEY = [SITE, "user_id"]
ACTIVE_WINDOW_DAYS = (1, 7, 28)
SAMPLE_BUCKETS = 1_000_000


def count_active_users(events: DataFrame, clock: LocalClock) -> DataFrame:
    """Compute exact rolling active user counts without exploding each reader into every day of the window.

    Each active day contributes +1 on that day and -1 on the reader's next active day or when the window
    expires, whichever comes first. A running sum of these deltas gives the counts.
    """
    reader_window = Window.partitionBy(*READER_KEY).orderBy("day")
    gap_days = least(
        datediff(lead("day").over(reader_window), "day"), lit(max(ACTIVE_WINDOW_DAYS))
    )
    activity = (
        events.filter(is_human() & has_reader())
        .select(*READER_KEY, local_day("timestamp", clock).alias("day"))
        .distinct()
        .withColumns(
            {"wait": gap_days, "is_new": lag("day").over(reader_window).isNull()}
        )
        .groupBy(SITE, "day", "wait")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )

    def sum_for_span(span: int, column: str = "users") -> Column:
        return F.sum(when(col("span") == span, col(column)).otherwise(0))

    # Each site now has at most one row per (day, wait), so the remaining steps can share one shuffle.
    daily_deltas = (
        activity.repartition(SITE)
        .withColumn("span", explode(lit([0, *ACTIVE_WINDOW_DAYS])))
        .groupBy(SITE, date_add("day", least("span", "wait")).alias("day"))
        .agg(
            *(
                (sum_for_span(0) - sum_for_span(span)).alias(f"users_{span}d")
                for span in ACTIVE_WINDOW_DAYS
            ),
            sum_for_span(0, "new_users").alias("new_users"),
        )
    )
    running_window = Window.partitionBy(SITE).orderBy("day")
    return (
        daily_deltas.withColumns(
            {
                f"users_{span}d": F.sum(f"users_{span}d").over(running_window)
                for span in ACTIVE_WINDOW_DAYS
            }
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", safe_ratio("users_1d", "users_28d"))
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact daily, 7-day and 28-day unique reader counts per site, along with new reader counts."""
    return count_active_users(
        Tables(spark, data_dir, settings.sites).client_events(), settings.clock
    )


def compute_cohort_retention(events: DataFrame, clock: LocalClock) -> DataFrame:
    """Compute weekly retention and revenue by cohort, defined as a reader's first week on a site in local time."""
    cohort_window = Window.partitionBy(SITE, "cohort_week").orderBy("week_offset")
    return (
        events.filter(is_human() & has_reader())
        .withColumn("day", local_day("timestamp", clock))
        .groupBy(*READER_KEY, week_start("day").alias("week"))
        .agg(total_ad_revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*READER_KEY)))
        .groupBy(
            SITE,
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("active_users"), money_sum("revenue").alias("revenue"))
        .withColumn("cohort_users", first("active_users").over(cohort_window))
        .select(
            SITE,
            "cohort_week",
            "week_offset",
            "cohort_users",
            "active_users",
            safe_ratio("active_users", "cohort_users").alias("retention"),
            "revenue",
            safe_ratio(money_sum("revenue", over=cohort_window), "cohort_users").alias(
                "cumulative_revenue_per_user"
            ),
        )
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return retention and cumulative revenue per user for each site's weekly reader cohorts."""
    return compute_cohort_retention(
        Tables(spark, data_dir, settings.sites).client_events(), settings.clock
    )


def compute_audience_overlap(events: DataFrame, site_settings: DataFrame) -> DataFrame:
    """Compute shared readers and Jaccard similarity for each pair of configured sites.

    Readers are pre-aggregated by the set of sites they visit, so pairs are generated per distinct set rather
    than per reader. Adding the set of all sites with a zero count ensures that every pair has a row.
    """
    configured_sites = site_settings.select(SITE)
    site_set = sort_array(collect_set(SITE)).alias("sites")
    site_set_counts = (
        events.filter(is_human() & has_reader())
        .join(broadcast_if_small(configured_sites), SITE, "left_semi")
        .select(*READER_KEY)
        .distinct()
        .groupBy("user_id")
        .agg(site_set)
        .groupBy("sites")
        .agg(count("*").alias("users"))
        .unionByName(configured_sites.agg(site_set, lit(0).alias("users")))
    )
    site_pairs = (
        site_set_counts.withColumn("site_a", explode("sites"))
        .withColumn(
            "site_b", explode(F.filter("sites", lambda site: site >= col("site_a")))
        )
        .groupBy("site_a", "site_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    # The row that pairs a site with itself holds its total audience size.
    audience_size = F.max(when(col("site_a") == col("site_b"), col("shared_users")))
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        site_pairs.withColumns(
            {
                f"users_{side}": audience_size.over(Window.partitionBy(f"site_{side}"))
                for side in "ab"
            }
        )
        .filter(col("site_a") < col("site_b"))
        .select("site_a", "site_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", safe_ratio("shared_users", union_size))
    )


def site_audience_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the audience overlap for each pair of sites."""
    tables = Tables(spark, data_dir, settings.sites)
    return compute_audience_overlap(tables.client_events(), tables.site_settings())


def sample_readers(
    events: DataFrame, fraction: float = 0.1, seed: str = "readers"
) -> DataFrame:
    """Return all events for a ``fraction`` of readers, sampled deterministically by hashing user id and ``seed``."""
    hash_bucket = pmod(xxhash64(lit(seed), "user_id"), lit(SAMPLE_BUCKETS))
    return events.filter(has_reader() & (hash_bucket < fraction * SAMPLE_BUCKETS))


def reader_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all events for a deterministic 10% sample of readers, keeping sessions and return visits intact."""
    return sample_readers(Tables(spark, data_dir, settings.sites).client_events())
