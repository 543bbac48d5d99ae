"""Approximate audience sizes using HyperLogLog sketches, which shuffle a few KB per group instead of every id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from inkmeter.functions.dates import utc_day, week_start
from inkmeter.functions.events import has_post, has_reader, is_human
from inkmeter.keys import POST_KEY, SITE
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables

# 2**14 registers: at most about 16 KB per sketch, and a standard error under 1%. Small sets use less memory.
SKETCH_BITS = 14


def _with_hashed_ids(events: DataFrame, *id_cols: str) -> DataFrame:
    """Replace non-null ids with their hashes, since sketches ignore empty strings and narrow rows sort faster."""
    return events.withColumns(
        {name: when(isnotnull(name), xxhash64(name)) for name in id_cols}
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union removes an unmerged sketch's dependence on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_post_audience(events: DataFrame) -> DataFrame:
    id_col_by_metric = {
        "approx_users": "user_id",
        "approx_pageviews": "page_view_id",
        "approx_sessions": "session_id",
    }
    return (
        _with_hashed_ids(
            events.filter(is_human() & has_post()), *id_col_by_metric.values()
        )
        .groupBy(*POST_KEY, utc_day().alias("day"))
        .agg(
            count("*").alias("events"),
            *(
                _estimate_cardinality(hll_sketch_agg(column, SKETCH_BITS)).alias(name)
                for name, column in id_col_by_metric.items()
            ),
        )
    )


def approx_post_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct users, page views and sessions per article and UTC day, over the full history."""
    return estimate_post_audience(
        Tables(spark, data_dir, settings.sites).client_events()
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build an exact ``events`` count and a ``readers`` sketch for each site and UTC ``day``."""
    return (
        _with_hashed_ids(events.filter(is_human() & has_reader()), "user_id")
        .groupBy(SITE, utc_day().alias("day"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"),
        )
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly unique readers per site and network-wide from :func:`build_daily_sketches`."""
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    scope = when(isnull(SITE), "network").otherwise("site")
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .withColumn(SITE, explode(array(col(SITE), lit(None))))
        .groupBy(scope.alias("scope"), SITE, "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            _estimate_cardinality(hll_union_agg("readers")).alias("approx_users"),
        )
    )
