"""Compare time series values with their historical baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    unix_date,
    weekday,
    zeroifnull,
)

from inkmeter.functions.numbers import percent_change, round_quotient, trend_label


def with_weekly_baseline(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    lookback_weeks: int,
    threshold_pct: float,
) -> DataFrame:
    """Compare the integer ``value_col`` with its mean over the rows exactly 1 to ``lookback_weeks`` weeks earlier.

    ``series`` must have one row per key and ``date_col``. Weekly rows are compared with the preceding weeks, and
    daily rows with the same weekday in those weeks. Missing weeks are skipped, not zero-filled or replaced by older
    ones, and a row with no history is its own baseline. Each window contains at most one row per week.

    Adds ``baseline``, ``baseline_weeks``, ``percent_change``, ``rounded_change`` (one decimal place) and ``trend``.
    """
    lookback_window = (
        Window.partitionBy(*keys, weekday(date_col))
        .orderBy(unix_date(date_col))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    with_totals = series.withColumns(
        {
            "baseline_weeks": count(value_col).over(lookback_window).cast("int"),
            "_earlier_total": coalesce(
                F.sum(value_col).over(lookback_window), col(value_col)
            ),
        }
    )
    # Comparing totals instead of means keeps both sides integers, so threshold checks and rounding ties are exact.
    num_weeks = greatest("baseline_weeks", lit(1))
    baseline_total = col("_earlier_total")
    scaled_value = col(value_col) * num_weeks
    change_pct = percent_change(scaled_value, baseline_total)
    return with_totals.withColumns(
        {
            "baseline": baseline_total / num_weeks,
            "percent_change": change_pct,
            "rounded_change": zeroifnull(
                round_quotient(
                    (scaled_value - baseline_total) * 100,
                    baseline_total,
                    1,
                    half_even=True,
                )
            ),
            "trend": trend_label(change_pct, threshold_pct),
        }
    ).drop("_earlier_total")
