"""Shared predicates and expressions that define readers, page views and ad revenue for tracker events."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, when

from inkmeter.functions.numbers import money_sum

# Event types sent by the first-party tracker.
PAGE_IMPRESSION = "page_impression"
AD_IMPRESSION = "ad_impression"
AD_CLICK = "ad_click"


def is_human() -> Column:
    """Match non-bot events. A null ``is_bot`` does not count as human."""
    return col("is_bot") == lit(False)


def is_page_impression() -> Column:
    return col("type") == PAGE_IMPRESSION


def is_ad_impression() -> Column:
    return col("type") == AD_IMPRESSION


def is_paid_impression() -> Column:
    return is_ad_impression() & (col("revenue") > 0)


def is_ad_click() -> Column:
    return col("type") == AD_CLICK


def is_ad_event() -> Column:
    return col("type").isin(AD_IMPRESSION, AD_CLICK)


def has_post() -> Column:
    """Match events associated with a post. Front pages have post id 0."""
    return col("wp_post_id") != 0


def has_text(column: str) -> Column:
    """Match rows where ``column`` is neither null nor empty."""
    return col(column) != ""


def has_reader() -> Column:
    """Match events whose user id identifies a single browser. Opted-out readers share an all-zero id."""
    return btrim("user_id", lit("0")) != ""


def is_article_view() -> Column:
    """Match non-bot page impressions on a post."""
    return is_human() & is_page_impression() & has_post()


def is_not_true(condition: Column) -> Column:
    """Match rows where ``condition`` is false or null, i.e. the rows that filtering on it would drop."""
    return ~coalesce(condition, lit(False))


def ad_revenue() -> Column:
    """Return revenue for ad impressions and clicks, else null. Revenue on other event types is a tracking error."""
    return when(is_ad_event(), col("revenue"))


def total_ad_revenue() -> Column:
    """Sum ad revenue across a group of events, including refunds. Returns 0 if there is none."""
    return money_sum(ad_revenue())
