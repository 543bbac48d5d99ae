"""Write the weekly and daily reports as one document per site. Sites without traffic are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, isnull, when, zeroifnull

from inkmeter.keys import SITE
from inkmeter.operators.filters import filter_sites
from inkmeter.periods import DateRange
from inkmeter.plans.reports.mail import (
    EXAMPLE_ROUTING,
    MailRouting,
    build_mail_message,
    parse_mail_message,
)
from inkmeter.plans.reports.pages import render_daily_pages, render_weekly_pages
from inkmeter.plans.reports.summaries import (
    daily_summary,
    summarize_report_week,
    weekly_summary,
)
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.documents import read_report_documents, write_report_documents
from inkmeter.sources.shards import read_date_shards, write_date_shards
from inkmeter.sources.tables import Tables
from inkmeter.storage import checkpoint_df, create_scratch_dir


def _publish_documents(
    documents: DataFrame, report_dir: str, settings: Settings, file_format: str = "html"
) -> DataFrame:
    """Write the documents and return their rows with the content read back from storage."""
    documents = checkpoint_df(documents)
    write_report_documents(
        documents, report_dir, file_format, keep_other_sites=settings.sites is not None
    )
    return read_report_documents(documents.drop(file_format), report_dir, file_format)


def _save_messages(
    pages: DataFrame, outbox_dir: str, routing: MailRouting, settings: Settings
) -> DataFrame:
    """Write weekly pages as email messages and return their rows with ``html`` replaced by the saved ``eml``."""
    message = build_mail_message(
        col(SITE), col("subject"), col("html"), routing, settings.run_time
    )
    report_dir = f"{outbox_dir}/week_start={settings.report_week.start}"
    return _publish_documents(
        pages.withColumn("eml", message).drop("html"), report_dir, settings, "eml"
    )


def weekly_report_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    template: str | None = None,
) -> DataFrame:
    """Write each site's report for the last complete week and return its subject line and HTML."""
    report_dir = f"{output_dir or create_scratch_dir(spark, 'reports')}/week_start={settings.report_week.start}"
    reports = _publish_documents(
        render_weekly_pages(weekly_summary(spark, data_dir, settings), template),
        report_dir,
        settings,
    )
    return reports.select(
        SITE, "week_start", "subject", "heading", "baseline_line", "html"
    )


def weekly_report_outbox(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    template: str | None = None,
    routing: MailRouting = EXAMPLE_ROUTING,
) -> DataFrame:
    """Write each site's weekly report as an email message for a mail client to pick up. No email is sent."""
    pages = render_weekly_pages(weekly_summary(spark, data_dir, settings), template)
    messages = _save_messages(
        pages, output_dir or create_scratch_dir(spark, "outbox"), routing, settings
    )
    return messages.select(SITE, "week_start", "subject", "eml")


def weekly_report_routing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    template: str | None = None,
    routing: MailRouting = EXAMPLE_ROUTING,
    shard_dir: str | None = None,
) -> DataFrame:
    """Build each site's weekly report from daily analytics shards and write it as an email to the site's recipients.

    If ``shard_dir`` is not set, the analytics events are first written as shards in the output directory. No email
    is sent. Returns one row per site and recipient with the parsed message fields, including sites with no message.
    """
    outbox_dir = output_dir or create_scratch_dir(spark, "outbox")
    tables = Tables(spark, data_dir, settings.sites)
    configured_sites = tables.site_settings().select(SITE)
    if shard_dir is None:
        write_date_shards(
            tables.analytics_events(), shard_dir := f"{outbox_dir}/shards"
        )

    def read_shards(days: DateRange) -> DataFrame:
        return filter_sites(read_date_shards(spark, shard_dir, days), settings.sites)

    pages = render_weekly_pages(
        summarize_report_week(tables, read_shards, settings), template
    )
    messages = _save_messages(pages, outbox_dir, routing, settings).withColumns(
        parse_mail_message(col("eml"))
    )
    coverage = (
        read_shards(settings.report_week)
        .groupBy(SITE)
        .agg(count_distinct("event_date").alias("days"))
    )
    return (
        configured_sites.join(messages, SITE, "full")
        .join(coverage, SITE, "left")
        .select(
            SITE,
            explode(routing.recipients_of(col(SITE))).alias("recipient"),
            zeroifnull("days").cast("int").alias("shard_days"),
            when(isnull("eml"), "no_traffic").otherwise("ready").alias("status"),
            *(
                "sender",
                "to_header",
                "subject",
                "latest_pageviews",
                "total_engaged_minutes",
                "avg_engagement_time",
            ),
            "html",
        )
    )


def daily_report_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    template: str | None = None,
) -> DataFrame:
    """Write each site's report for the previous day and return its metrics and HTML."""
    report_dir = f"{output_dir or create_scratch_dir(spark, 'reports')}/day={settings.report_day}"
    summary = daily_summary(spark, data_dir, settings)
    reports = _publish_documents(
        render_daily_pages(summary, template), report_dir, settings
    )
    return reports.select(*summary.drop("day", "baseline_weeks").columns, "html")
