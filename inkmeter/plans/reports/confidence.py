"""Test the weekly change in page views for statistical significance, using a Poisson bootstrap over sessions.

A session contributes only its view counts in the report week and in the baseline weeks, and the sum of ``n``
independent Poisson(1) weights is Poisson(``n``). Sessions are therefore grouped into profiles by those two
counts, so the cost of resampling depends on the number of profiles rather than the number of sessions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count_if,
    datediff,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    sort_array,
    when,
    xxhash64,
)

from inkmeter.functions.events import is_page_impression
from inkmeter.functions.numbers import percent_change
from inkmeter.keys import SITE
from inkmeter.operators.filters import filter_session_range
from inkmeter.periods import report_ranges
from inkmeter.plans.traffic.daily import with_session_day
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df

BOOTSTRAP_RESAMPLES = 4000
CONFIDENCE_LEVEL = 0.95


def build_session_profiles(events: DataFrame, settings: Settings) -> DataFrame:
    """Count sessions (``visits``) by site and by their ``current`` and ``earlier`` view counts.

    ``weeks`` is a bitmask of the weeks with traffic, where bit 0 is the report week.
    """
    weeks_ago = floor(datediff(lit(settings.report_week.last), "day") / 7)
    is_view = is_page_impression()
    session_id = nullif("session_id", lit(""))
    # Each view without a session ID counts as its own session. These are grouped by week here and split again below.
    session_totals = (
        with_session_day(events, settings.clock)
        .groupBy(
            SITE, session_id, when(isnull(session_id), weeks_ago).alias("lone_week")
        )
        .agg(
            count_if(is_view).alias("views"),
            count_if(is_view & (weeks_ago == 0)).alias("current"),
            count_if(is_view & weeks_ago.between(1, settings.lookback)).alias(
                "earlier"
            ),
            bit_or(
                when(weeks_ago <= settings.lookback, F.pow(2, weeks_ago).cast("long"))
            ).alias("weeks"),
        )
    )
    is_sessionless = isnotnull("lone_week")
    profile_columns = [
        when(is_sessionless, least(name, lit(1))).otherwise(col(name)).alias(name)
        for name in ("current", "earlier")
    ]
    session_count = when(is_sessionless, col("views")).otherwise(least("views", lit(1)))
    return session_totals.groupBy(SITE, *profile_columns).agg(
        F.sum(session_count).alias("visits"), bit_or("weeks").alias("weeks")
    )


def _bootstrap_views(profiles: DataFrame) -> DataFrame:
    """Return each site's ``current`` and ``earlier`` view totals per ``resample``.

    Each profile has its own seed, so its draws do not depend on other rows or their order.
    """

    def resample_site(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BOOTSTRAP_RESAMPLES), np.int64)
        for profile in (row for batch in batches for row in batch.to_pylist()):
            draws = np.random.default_rng(abs(profile["seed"])).poisson(
                profile["visits"], BOOTSTRAP_RESAMPLES
            )
            totals += np.outer([profile["current"], profile["earlier"]], draws)
        columns = [
            pa.repeat(group_key[0], BOOTSTRAP_RESAMPLES),
            np.arange(BOOTSTRAP_RESAMPLES),
            *totals,
        ]
        yield pa.record_batch(columns, [SITE, "resample", "current", "earlier"])

    seeded_profiles = profiles.withColumn("seed", xxhash64(SITE, "current", "earlier"))
    return seeded_profiles.groupBy(SITE).applyInArrow(
        resample_site, f"{SITE} string, resample long, current long, earlier long"
    )


def _change() -> Column:
    return percent_change(col("current") * col("baseline_weeks"), col("earlier"))


def compute_trend_intervals(profiles: DataFrame) -> DataFrame:
    """Compute the percent change and its confidence interval for each site with traffic in the report week.

    ``profiles`` is the output of :func:`build_session_profiles`.
    """
    profiles = checkpoint_df(profiles)
    site_trends = (
        profiles.groupBy(SITE)
        .agg(
            F.sum("visits").alias("visits"),
            *(
                F.sum(col("visits") * col(name)).alias(name)
                for name in ("current", "earlier")
            ),
            bit_or("weeks").alias("weeks"),
        )
        .filter(col("weeks") % 2 == 1)
        .withColumn("baseline_weeks", bit_count("weeks") - 1)
        .select(SITE, "visits", _change().alias("percent_change"), "baseline_weeks")
    )
    tail_size = round(BOOTSTRAP_RESAMPLES * (1 - CONFIDENCE_LEVEL) / 2)
    lower_bound = col("changes")[tail_size - 1]
    upper_bound = col("changes")[BOOTSTRAP_RESAMPLES - tail_size]
    return (
        site_trends.join(_bootstrap_views(profiles), SITE)
        .groupBy(SITE, "visits", "percent_change")
        .agg(sort_array(collect_list(_change())).alias("changes"))
        .withColumns(
            {
                "change_low": lower_bound,
                "change_high": upper_bound,
                "beyond_chance": (lower_bound > 0) | (upper_bound < 0),
            }
        )
        .drop("changes")
    )


def weekly_trend_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each site's weekly change in page views."""
    history, _ = report_ranges(settings.report_week.last, settings.history_days)
    time_range = settings.clock.midnight(history.start), settings.clock.midnight(
        history.end
    )
    events = filter_session_range(
        Tables(spark, data_dir, settings.sites).client_events(*time_range), *time_range
    )
    return compute_trend_intervals(build_session_profiles(events, settings))
