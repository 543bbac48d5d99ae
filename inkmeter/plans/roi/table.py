"""The ROI table: ad revenue and audience metrics per site, article and UTC day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from inkmeter.functions.dates import format_event_day, utc_day, in_time_range
from inkmeter.functions.events import (
    ad_revenue,
    has_post,
    is_ad_impression,
    is_paid_impression,
)
from inkmeter.functions.numbers import rate_lookup, safe_ratio
from inkmeter.functions.text import clean_url, post_category
from inkmeter.keys import POST_KEY, SITE
from inkmeter.operators import filters
from inkmeter.operators.joins import broadcast_if_small, salted_join
from inkmeter.operators.measures import MEMBER, Measures
from inkmeter.periods import DAY
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.schemas import POST_ATTRIBUTES
from inkmeter.sources.tables import Tables

POST_DAY_KEY = [*POST_KEY, "day"]
ROI_KEY = [*POST_KEY, "dt_event"]

# Output columns of the ROI table, in order.
ROI_COLUMNS = [
    *ROI_KEY,
    "cleaned_url",
    "website_category",
    "wp_publish_date",
    "author_display_name",
    "article_title",
    "lexeme_count",
    "sentiment",
    "raw_permalink",
    "blended_eCPM",
    "total_revenue_blended_ecpm",
    "total_ad_impressions",
    "ad_impressions_with_revenue",
    "total_revenue",
    "total_users",
    "total_pageviews",
    "total_sessions",
    "monetizable_imp_per_pv",
    "pageviews_per_visit",
]

MAX_RUNS_PER_PASS = 63


def roi_measures() -> Measures:
    return Measures(
        counts={
            "total_ad_impressions": is_ad_impression(),
            "ad_impressions_with_revenue": is_paid_impression(),
        },
        money={"total_revenue": ad_revenue()},
        distinct={
            "total_users": col("user_id"),
            "total_pageviews": col("page_view_id"),
            "total_sessions": col("session_id"),
        },
    )


def filter_human_post_events(events: DataFrame) -> DataFrame:
    """Keep non-bot events on posts. Site, post type and time filters are applied separately."""
    return filters.filter_content_events(filters.filter_human_traffic(events))


def aggregate_by_post_day(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate impressions, revenue, exact distinct counts and any ``extra_aggs`` by post and UTC ``day``."""
    return events.groupBy(*POST_KEY, utc_day().alias("day")).agg(
        *roi_measures().aggregates(), *extra_aggs
    )


def with_yield_ratios(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "monetizable_imp_per_pv": safe_ratio(
                "ad_impressions_with_revenue", "total_pageviews"
            ),
            "pageviews_per_visit": safe_ratio("total_pageviews", "total_sessions"),
        }
    )


def with_site_rate(
    df: DataFrame, site_settings: DataFrame, settings: Settings, rate_col: str
) -> DataFrame:
    """Add each site's eCPM rate from ``settings.rates`` if set, otherwise from ``site_settings``."""
    if settings.rates is not None:
        return df.withColumn(
            rate_col, rate_lookup(col(SITE), settings.rates, settings.default_rate)
        )
    rates = broadcast_if_small(
        site_settings.select(SITE, col("blended_ecpm").alias(rate_col))
    )
    return df.join(rates, SITE, "left").withColumn(
        rate_col, coalesce(rate_col, lit(float(settings.default_rate)))
    )


def join_events_metadata(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Left join post metadata onto events; the metadata columns are null for unmatched events."""
    return salted_join(events, posts, POST_KEY, "left")


def distinct_post_keys(events: DataFrame) -> DataFrame:
    return events.filter(has_post()).select(*POST_KEY).distinct()


def sort_roi(roi: DataFrame) -> DataFrame:
    return roi.orderBy(desc("dt_event"), *POST_KEY)


@dataclass(frozen=True)
class RoiRules:
    """Lookup tables and settings used to filter ROI events and calculate their revenue."""

    posts: DataFrame
    site_settings: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def read(cls, tables: Tables, settings: Settings) -> "RoiRules":
        return cls(tables.post_metadata(), tables.site_settings(), settings)

    def terms(self) -> str:
        """Return a fingerprint of the configuration that affects a post's ROI rows, excluding post metadata."""
        site_settings_hash = self.site_settings.agg(
            bit_xor(xxhash64(to_json(struct("*"))))
        ).first()[0]
        setting_names = (
            "sites",
            "rates",
            "default_rate",
            "excluded_post_types",
            "keep_unmatched",
        )
        return repr(
            [
                site_settings_hash,
                *(getattr(self.settings, name) for name in setting_names),
            ]
        )

    def on_roi_sites(self, df: DataFrame) -> DataFrame:
        if self.settings.sites is not None:
            return filters.filter_sites(df, self.settings.sites)
        sites = broadcast_if_small(self.site_settings.filter("in_roi").select(SITE))
        return df.join(sites, SITE, "left_semi").select(df.columns)

    def countable(self, events: DataFrame) -> DataFrame:
        """Keep non-bot post events on ROI sites, without filtering by time."""
        return self.on_roi_sites(filter_human_post_events(events))

    def in_span(self, events: DataFrame) -> DataFrame:
        """Keep non-bot post events on ROI sites within the ROI lookback window."""
        return self.countable(
            filters.filter_trailing_days(
                events, self.settings.run_time, self.settings.roi_days
            )
        )

    def _keep_articles(self, joined: DataFrame) -> DataFrame:
        articles = filters.filter_post_types(
            joined, self.settings.excluded_post_types, self.settings.keep_unmatched
        )
        return articles.withColumns(
            {"cleaned_url": clean_url("permalink"), "website_category": post_category()}
        )

    def with_article(self, totals: DataFrame) -> DataFrame:
        """Join post metadata, filter to articles, and add ``cleaned_url`` and ``website_category``."""
        return self._keep_articles(totals.join(self.posts, POST_KEY, "left"))

    def enrich(self, events: DataFrame) -> DataFrame:
        """Return the ROI table's source events, enriched with the same columns as :meth:`with_article`."""
        return self._keep_articles(
            join_events_metadata(self.in_span(events), self.posts)
        )

    def label(
        self, events: DataFrame, label_col: str, label_expr: Column, default: str
    ) -> DataFrame:
        """Return the ROI table's source events with a label column, evaluated per post rather than per event."""
        labels = self.posts.select(*POST_KEY, "post_type", label_expr.alias(label_col))
        joined = join_events_metadata(self.in_span(events), labels).fillna(
            {label_col: default}
        )
        return filters.filter_post_types(
            joined, self.settings.excluded_post_types, self.settings.keep_unmatched
        )

    def with_blended_revenue(self, metrics: DataFrame) -> DataFrame:
        """Add the site's blended eCPM and the revenue from paid impressions at that rate."""
        with_rate = with_site_rate(
            metrics, self.site_settings, self.settings, "blended_eCPM"
        )
        blended_revenue = (
            col("ad_impressions_with_revenue") * col("blended_eCPM") / 1000
        )
        return with_rate.withColumn("total_revenue_blended_ecpm", blended_revenue)

    def describe(self, metrics: DataFrame, *leading_cols: str) -> DataFrame:
        """Convert metrics per post and ``day`` to the ROI output schema, with any ``leading_cols`` first."""
        enriched = with_yield_ratios(
            self.with_blended_revenue(self.with_article(metrics))
        )
        formatted = enriched.withColumns(
            {"dt_event": format_event_day("day"), "raw_permalink": col("permalink")}
        )
        return formatted.select(*leading_cols, *ROI_COLUMNS)

    def table(self, events: DataFrame) -> DataFrame:
        """Build the unsorted ROI table.

        Events are aggregated before the metadata join. This keeps titles and URLs out of the large shuffle
        and avoids join skew: even a post with a third of the traffic is reduced to one row per day.
        """
        return self.describe(aggregate_by_post_day(self.in_span(events)))

    def snapshots(self, events: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
        """Build a point-in-time ROI snapshot for each run time; ``run`` is the index into ``run_times``.

        Each run includes the events in its lookback window that were received before its run time. All runs share
        one scan and one large shuffle: each ID gets a bitmask of the runs that include it, and is counted once
        per set bit after the shuffle.
        """
        if not 0 < len(run_times) <= MAX_RUNS_PER_PASS:
            raise ValueError(f"one pass computes from 1 to {MAX_RUNS_PER_PASS} runs")
        lookback = self.settings.roi_days * DAY
        run_bitmask = sum(
            when(
                in_time_range("timestamp", as_of - lookback, None)
                & in_time_range("received_at", None, as_of),
                1 << run,
            )
            .otherwise(0)
            .cast("long")
            for run, as_of in enumerate(run_times)
        )
        eligible_events = (
            self.countable(events)
            .withColumn("runs", run_bitmask)
            .filter(col("runs") != 0)
        )
        measures = roi_measures()
        members = (
            measures.stack_members(eligible_events, additive_member=col("runs"))
            .groupBy(*POST_KEY, utc_day().alias("day"), *MEMBER)
            .agg(bit_or("runs").alias("runs"), *measures.additive())
        )
        # This aggregation leaves only a few rows per post and day, so repartition by post before the explode.
        metrics = (
            members.groupBy(*POST_KEY, "day", "runs")
            .agg(*measures.from_members())
            .repartition(*POST_KEY)
            .withColumn("run", explode(lit(list(range(len(run_times))))))
            .filter(getbit("runs", "run") == 1)
            .groupBy("run", *POST_KEY, "day")
            .agg(*measures.from_parts())
        )
        return self.describe(metrics, "run")


def read_roi_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, RoiRules]:
    """Read all events in the ROI lookback window and the rules to apply to them."""
    tables = Tables(spark, data_dir, settings.sites)
    return tables.client_events(since=settings.roi_start), RoiRules.read(
        tables, settings
    )


def content_roi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ad revenue and audience per site, article and day in the ROI lookback window, latest day first."""
    events, rules = read_roi_inputs(spark, data_dir, settings)
    return sort_roi(rules.table(events))


def project_enriched_events(article_events: DataFrame) -> DataFrame:
    """Select the columns of the event-level feed from events enriched with article metadata."""
    return article_events.select(
        "timestamp",
        format_event_day().alias("dt_event"),
        *POST_KEY,
        *("type", "revenue", "user_id", "page_view_id", "session_id"),
        *(name for name in POST_ATTRIBUTES if name != "post_type"),
        *("cleaned_url", "website_category"),
    )


def enriched_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ROI table's source events with their article metadata, cleaned URL and category."""
    events, rules = read_roi_inputs(spark, data_dir, settings)
    return project_enriched_events(rules.enrich(events))


def lookup_post_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up metadata for every post with at least one event on an ROI site; ``found`` flags the matches."""
    tables = Tables(spark, data_dir, settings.sites)
    rules = RoiRules.read(tables, settings)
    post_keys = distinct_post_keys(rules.on_roi_sites(tables.client_events()))
    return post_keys.join(
        rules.posts.withColumn("found", lit(True)), POST_KEY, "left"
    ).fillna({"found": False})
