"""Render report metrics as subject lines and HTML pages, one row per site.

A template is HTML with ``$name`` placeholders. It may reference any column of the summary, as well as
``heading``, ``subject``, ``period``, ``pageviews``, ``comparison``, ``baseline_line`` and ``engagement_line``.
All values are HTML-escaped, and nulls render as ``n/a``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, format_string, lit, when

from inkmeter.functions.text import capitalize_label, escape_html, fill_template
from inkmeter.keys import SITE

MISSING_PLACEHOLDER = "n/a"

# Format strings for the report text.
SUBJECT = "%s analytics report for %s (%s)"
HEADING = "%s Analytics Report for %s"
BASELINE_LINE = "Pageviews vs baseline: %.1f%% (%s)"
ENGAGEMENT_LINE = "Total engaged time trend: %s"


def default_template() -> str:
    return (
        resources.files(__package__).joinpath("page.html").read_text(encoding="utf-8")
    )


def _describe_baseline(unit: Column) -> Column:
    """Describe the actual number of baseline periods, which may be fewer than the full lookback."""
    count = col("baseline_weeks")
    return (
        when(count == 0, format_string("no earlier %s to compare with", unit))
        .when(count == 1, format_string("compared with 1 earlier %s", unit))
        .otherwise(format_string("compared with %d earlier %ss", count, unit))
    )


def _render(summary: DataFrame, cadence: str, template: str | None) -> DataFrame:
    trend = capitalize_label(col("pv_trend"))
    with_text = summary.withColumns(
        {
            "subject": format_string(SUBJECT, lit(cadence), SITE, "report_date"),
            "heading": format_string(
                HEADING, lit(cadence), capitalize_label(col(SITE))
            ),
            "baseline_line": format_string(BASELINE_LINE, "pv_percent_change", trend),
        }
    )

    def format_value(name: str) -> Column:
        return escape_html(coalesce(col(name).cast("string"), lit(MISSING_PLACEHOLDER)))

    page_template = (default_template() if template is None else template).rstrip("\n")
    return with_text.withColumns(
        {
            "html": fill_template(page_template, with_text.columns, format_value),
            "heading": format_value("heading"),
        }
    )


def render_weekly_pages(summary: DataFrame, template: str | None = None) -> DataFrame:
    """Add ``subject``, an escaped ``heading``, ``baseline_line`` and ``html`` to a weekly summary."""
    engagement_trend = coalesce(
        capitalize_label(col("engaged_minutes_trend")), lit(MISSING_PLACEHOLDER)
    )
    template_columns = {
        "period": lit("Week"),
        "pageviews": col("latest_pageviews"),
        "comparison": _describe_baseline(lit("week")),
        "engagement_line": format_string(ENGAGEMENT_LINE, engagement_trend),
    }
    return _render(summary.withColumns(template_columns), "Weekly", template).drop(
        *template_columns
    )


def render_daily_pages(summary: DataFrame, template: str | None = None) -> DataFrame:
    """Add ``subject``, an escaped ``heading``, ``baseline_line`` and ``html`` to a daily summary."""
    template_columns = {
        "period": lit("Date"),
        "comparison": _describe_baseline(date_format("day", "EEEE")),
        "engagement_line": lit(""),
    }
    return _render(summary.withColumns(template_columns), "Daily", template).drop(
        *template_columns
    )
