"""Forecast each site's daily page views from its recent level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    weekday,
    when,
    zeroifnull,
)

from inkmeter.functions.dates import days_spanned, local_day, in_date_range
from inkmeter.functions.events import is_human, is_page_impression
from inkmeter.keys import SITE
from inkmeter.periods import WEEK, DateRange, LocalClock
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df

LEVEL_HALF_LIFE_DAYS = 7

# Pseudocount of page views added to every weekday, so that noise on small sites is not mistaken for seasonality.
SEASONALITY_PRIOR_VIEWS = 50


def forecast_week(
    events: DataFrame, history_start: date, week: DateRange, clock: LocalClock
) -> DataFrame:
    """Forecast ``week`` from the history since ``history_start``, for sites with page views in the preceding week.

    A weekday's seasonal factor is the ratio of its views to those expected under uniform traffic. The level is the
    exponentially weighted mean of the deseasonalized daily views. Days before a site's first view are excluded.
    """
    day, views = col("day"), col("actual")
    daily_views = checkpoint_df(
        events.filter(is_human() & is_page_impression())
        .groupBy(SITE, local_day("timestamp", clock).alias("day"))
        .agg(count("*").alias("actual"))
    )
    active_sites = (
        daily_views.filter(in_date_range(day, DateRange(week.start - WEEK, week.start)))
        .select(SITE)
        .distinct()
    )
    date_spine = days_spanned(
        lit(min(history_start, week.start - WEEK)), lit(week.last)
    )
    series = (
        active_sites.withColumn("day", explode(date_spine))
        .join(daily_views, [SITE, "day"], "left")
        .fillna(0)
    )

    site_window = Window.partitionBy(SITE)
    weekday_window = Window.partitionBy(SITE, weekday(day))
    historical_views = when(
        (day < week.start) & (F.sum(views).over(site_window.orderBy(day)) > 0), views
    )
    expected_views = avg("known").over(site_window) * count("known").over(
        weekday_window
    )
    seasonal_factor = (
        zeroifnull(F.sum("known").over(weekday_window)) + SEASONALITY_PRIOR_VIEWS
    ) / (expected_views + SEASONALITY_PRIOR_VIEWS)
    weight = when(
        isnotnull("known"),
        F.pow(0.5, datediff(lit(week.start), day) / LEVEL_HALF_LIFE_DAYS),
    )
    level = F.sum(weight * col("known")).over(site_window) / F.sum(
        weight * col("factor")
    ).over(site_window)
    return (
        series.withColumns(
            {
                "known": historical_views,
                "week_before": lag(views, 7).over(site_window.orderBy(day)),
            }
        )
        .withColumn("factor", seasonal_factor)
        .select(
            SITE, day, views, "week_before", (level * col("factor")).alias("forecast")
        )
        .filter(in_date_range(day, week))
    )


def daily_pageview_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's forecast and actual page views for each day of the report week."""
    clock, week = settings.clock, settings.report_week
    events = Tables(spark, data_dir, settings.sites).client_events(
        clock.midnight(settings.tracking_start), clock.midnight(week.end)
    )
    return forecast_week(events, settings.tracking_start, week, clock)
