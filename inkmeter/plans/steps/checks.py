"""Standalone data quality checks for the ROI table. Each check computes only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from inkmeter.keys import SITE
from inkmeter.operators import quality
from inkmeter.plans.roi.table import content_roi
from inkmeter.settings import DEFAULTS, Settings


def roi_emptiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the ROI table is not empty."""
    return quality.check_non_empty(content_roi(spark, data_dir, settings))


def roi_site_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each site in the ROI table meets the minimum row count for an export."""
    return quality.check_min_rows_per_group(
        content_roi(spark, data_dir, settings), SITE, settings.min_rows
    )


def roi_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the latest article in the ROI table was published on the run date."""
    return quality.check_freshness(
        content_roi(spark, data_dir, settings), "wp_publish_date", settings.run_date
    )
