"""Export the ROI table as CSV, with optional data quality checks."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from inkmeter.keys import SITE
from inkmeter.operators import quality
from inkmeter.plans.roi.table import ROI_COLUMNS, content_roi
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.csv import ExportTargets, read_csv_export, export_to_targets
from inkmeter.storage import checkpoint_df, create_scratch_dir

log = logging.getLogger("inkmeter")

LATEST_EXPORT_NAME = "content_roi_latest"


def build_export_targets(
    settings: Settings, output_dir: str, publish_dir: str | None = None
) -> ExportTargets:
    return ExportTargets(
        dated=f"{output_dir}/content_roi_p{settings.roi_days}d_{settings.run_date.isoformat()}",
        latest=f"{output_dir}/{LATEST_EXPORT_NAME}",
        published=f"{publish_dir}/{LATEST_EXPORT_NAME}" if publish_dir else None,
    )


def content_roi_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Write the ROI table as a dated CSV snapshot and two gzip copies (latest and published).

    A rerun overwrites the same day's snapshot and both copies. Returns the exported rows, labeled by ``target``.
    """
    output_dir = output_dir or create_scratch_dir(spark, "roi-export")
    targets = build_export_targets(
        settings, output_dir, publish_dir or f"{output_dir}/published"
    )
    roi = checkpoint_df(content_roi(spark, data_dir, settings))
    export_to_targets(roi, targets)
    if log.isEnabledFor(logging.INFO):
        log.info("exported %d ROI rows to %s", roi.count(), targets.dated)
    exports = [
        read_csv_export(spark, path, roi.schema).select(
            lit(target).alias("target"), "*"
        )
        for target, path in targets
    ]
    return reduce(DataFrame.unionByName, exports)


def run_roi_checks(
    roi: DataFrame, settings: Settings = DEFAULTS, null_gate: bool = False
) -> DataFrame:
    """Run the pre-export checks. Checks on missing columns are skipped; the required-columns check reports those."""
    checks = [
        quality.check_non_empty(roi),
        quality.check_required_columns(roi, ROI_COLUMNS),
    ]
    if SITE in roi.columns:
        checks.append(quality.check_min_rows_per_group(roi, SITE, settings.min_rows))
    if "wp_publish_date" in roi.columns:
        checks.append(
            quality.check_freshness(roi, "wp_publish_date", settings.run_date)
        )
    if null_gate:
        checks.append(quality.check_no_nulls(roi))
    return quality.combine_checks(*checks)


def validated_roi_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    null_gate: bool = False,
) -> DataFrame:
    """Export the ROI table only if it passes the non-empty, required-columns, row count and freshness checks.

    All checks run before any write, so a failure leaves previous exports intact. Returns every check result, with
    the number of rows read back from the gzip copy. ``null_gate`` also rejects null and NaN values.
    """
    roi = checkpoint_df(content_roi(spark, data_dir, settings))
    check_results = checkpoint_df(run_roi_checks(roi, settings, null_gate))
    exported_rows = 0
    if quality.all_passed(check_results):
        targets = build_export_targets(
            settings, output_dir or create_scratch_dir(spark, "roi-export")
        )
        export_to_targets(roi, targets)
        exported_rows = read_csv_export(spark, targets.latest, roi.schema).count()
    return check_results.withColumn("exported_rows", lit(exported_rows).cast("long"))
