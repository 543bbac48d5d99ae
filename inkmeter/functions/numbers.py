"""Sums, ratios, rounding and trends whose results do not depend on row order or partitioning."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    floor,
    get,
    lit,
    log1p,
    rint,
    shiftright,
    signum,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

MONEY_SCALE = 1e8
MSEC_PER_MINUTE = 60_000


def to_money_units(amount: Column) -> Column:
    """Convert an amount to fixed-point units (8 decimal places), stored as an integer-valued double."""
    return rint(amount * MONEY_SCALE)


def split_money(amount: Column) -> tuple[Column, Column]:
    """Split an amount into fixed-point units and the remainder beyond 8 decimal places (normally 0)."""
    units = when(
        F.abs(amount) < sys.float_info.max / MONEY_SCALE**2, to_money_units(amount)
    ).otherwise(0.0)
    return units, amount - units / MONEY_SCALE


def combine_money(units: Column, remainder: Column) -> Column:
    """Recombine the output of :func:`split_money` into an amount. Returns 0 for null input."""
    return coalesce(units / MONEY_SCALE + remainder, lit(0.0))


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum monetary amounts over a group or window. Returns 0 if there are none.

    Integer-valued doubles add exactly, so totals up to about 20 million are order-independent and refunds
    cancel to exactly 0. Unlike a decimal sum, this avoids overflow, truncated digits and casting overhead.
    """
    component_sums = [
        F.sum(part)
        for part in split_money(col(amount) if isinstance(amount, str) else amount)
    ]
    return combine_money(
        *(total if over is None else total.over(over) for total in component_sums)
    )


def mean_per_thousand(amount: str) -> Column:
    """Aggregate the mean amount per thousand rows. Uses a single division, so equal means are bit-identical."""
    units, remainder = (zeroifnull(F.sum(part)) for part in split_money(col(amount)))
    return (units + remainder * MONEY_SCALE) / (F.count("*") * (MONEY_SCALE / 1000))


def safe_ratio(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is 0 or either operand is null."""
    ratio = try_divide(numerator, denominator)
    return ratio if default is None else coalesce(ratio, lit(float(default)))


def per_thousand(amount: str, count: str) -> Column:
    """Compute revenue per thousand impressions or page views. Returns null if the count is 0."""
    return safe_ratio(col(amount) * 1000, count)


def rate_lookup(
    site: Column, rates: Mapping[str, float], default: float = 0.0
) -> Column:
    """Look up the rate for ``site``, falling back to ``default``."""
    rate_cases = [
        when(site == name, float(rate))
        for name, rate in rates.items()
        if rate is not None
    ]
    return coalesce(*rate_cases, lit(float(default)))


def round_quotient(
    numerator: Column, denominator: Column, scale: int, half_even: bool = False
) -> Column:
    """Round the exact quotient of two integers to ``scale`` decimal places. Returns null for a zero denominator.

    Uses HALF_UP rounding, or HALF_EVEN if ``half_even`` is set. Rounding a double would mishandle ties such as
    201/200, which have no exact floating-point representation. The decimal quotient has 18 decimal places,
    enough to distinguish ties from nearby values for any denominator of up to 15 digits.
    """
    quotient = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return (bround if half_even else F.round)(quotient, scale).cast("double")


def percent_change(current: Column, baseline: Column) -> Column:
    """Compute the percent change from ``baseline``. Returns 0 for a zero baseline.

    For integer inputs this is a single division, so a change of exactly 10 percent is exactly 10.0.
    """
    return when(baseline == 0, 0.0).otherwise(
        (current - baseline) * 100.0 / baseline + 0.0
    )


def trend_label(change: Column, threshold: float) -> Column:
    """Label a change ``high`` or ``low`` if its magnitude strictly exceeds ``threshold``, otherwise ``normal``."""
    return (
        when(change > threshold, "high")
        .when(change < -threshold, "low")
        .otherwise("normal")
    )


def array_median(values: Column) -> Column:
    """Compute the median of a small array, averaging the two middle values if its size is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``. Each bucket is about 1 percent wide."""
    return floor(signum(value) * log1p(F.abs(value)) * 100)
