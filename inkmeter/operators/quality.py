"""Data-quality checks implemented as aggregations.

Every check returns rows of ``check_name, subject, observed, passed``, so any number of them can be
reported together before :func:`enforce_checks` decides whether a job may continue.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
)

WHOLE_TABLE = "*"
MAX_REPORTED_FAILURES = 20


class QualityError(RuntimeError):
    """Raised when a table fails a required data-quality check."""


def _check_result_columns(
    check_name: str, observed: Column, passed: Column, subject: Column | None = None
) -> list[Column]:
    return [
        lit(check_name).alias("check_name"),
        (lit(WHOLE_TABLE) if subject is None else subject.cast("string")).alias(
            "subject"
        ),
        observed.cast("string").alias("observed"),
        coalesce(passed, lit(False)).alias("passed"),
    ]


def check_non_empty(df: DataFrame) -> DataFrame:
    return df.select(*_check_result_columns("non_empty", count("*"), count("*") > 0))


def check_required_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that the schema contains ``columns``, reporting how many are missing. Reads no data."""
    missing_count = len(set(columns) - set(df.columns))
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *_check_result_columns(
            "required_columns", lit(missing_count), lit(missing_count == 0)
        )
    )


def check_min_rows_per_group(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Check that each group has at least ``min_rows`` rows, one result per group. Absent groups are not detected."""
    row_count = col("count")
    return (
        df.groupBy(key)
        .count()
        .select(
            *_check_result_columns(
                "min_rows", row_count, row_count >= min_rows, col(key)
            )
        )
    )


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that ``keys`` are unique, reporting the number of duplicated keys."""
    duplicate_count = count_if(col("count") > 1)
    return (
        df.groupBy(*keys)
        .count()
        .select(
            *_check_result_columns("unique_key", duplicate_count, duplicate_count == 0)
        )
    )


def check_freshness(df: DataFrame, column: str, today: date) -> DataFrame:
    """Check that the latest date in ``column`` is ``today``. A future date also fails."""
    latest_date = F.max(column).cast("date")
    return df.select(
        *_check_result_columns("freshness", latest_date, latest_date == lit(today))
    )


def count_null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name, total_rows, null_cells`` for each column, in one pass. NaN counts as null."""
    dtypes = dict(df.dtypes)

    def null_stats(name: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name)
            if dtypes[name] in ("float", "double")
            else isnull(name)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_missing).alias("null_cells"),
        )

    column_stats = array(*map(null_stats, columns or df.columns))
    return df.agg(column_stats.alias("tallies")).select(inline("tallies"))


def check_no_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Check for nulls and NaNs, returning one result per column."""
    null_count = col("null_cells")
    return count_null_cells(df, columns).select(
        *_check_result_columns(
            "no_nulls", null_count, null_count == 0, col("column_name")
        )
    )


def combine_checks(*checks: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, checks)


def all_passed(checks: DataFrame) -> bool:
    return checks.filter(~col("passed")).isEmpty()


def enforce_checks(checks: DataFrame) -> None:
    """Raise :class:`QualityError` with a sample of the failures if any check failed."""
    failures = checks.filter(~col("passed")).drop("passed").take(MAX_REPORTED_FAILURES)
    if failures:
        raise QualityError(
            "failed checks: " + "; ".join(str(row.asDict()) for row in failures)
        )
