"""Score sessions by their behavioural similarity to sessions that the tracker flags as bots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from inkmeter.functions.dates import seconds_between, in_time_range
from inkmeter.functions.events import (
    has_text,
    is_ad_click,
    is_ad_impression,
    is_page_impression,
    is_paid_impression,
)
from inkmeter.keys import SESSION_KEY
from inkmeter.models.classify import with_features, with_probability
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sources.tables import Tables
from inkmeter.storage import scratch_table


def aggregate_session_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate event counts and duration per session. A session is ``flagged`` if any event has ``is_bot`` set."""
    return (
        events.filter(has_text("session_id"))
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("events"),
            bool_or("is_bot").alias("flagged"),
            F.min("timestamp").alias("started"),
            seconds_between(F.min("timestamp"), F.max("timestamp"))
            .cast("double")
            .alias("seconds"),
            count_if(is_page_impression()).alias("pages"),
            count_if(is_ad_impression()).alias("ads"),
            count_if(is_paid_impression()).alias("paid"),
            count_if(is_ad_click()).alias("clicks"),
        )
    )


def _build_bot_features() -> dict[str, Column]:
    pages = greatest("pages", lit(1))
    interactions = col("events") - col("pages") - col("ads") - col("clicks")
    log_seconds_per_page = log1p(col("seconds") / pages)
    return {
        "depth": log(pages),
        "pace": log_seconds_per_page,
        "pace_between_pages": when(pages > 1, log_seconds_per_page).otherwise(0.0),
        "single_page": (pages == 1).cast("double"),
        "ads_per_page": log1p(col("ads") / pages),
        "paid_per_page": log1p(col("paid") / pages),
        "clicks_per_page": log1p(col("clicks") / pages),
        "interactions_per_page": log1p(interactions / pages),
    }


def score_bot_sessions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled sessions that started before ``cutoff`` and score all sessions that started at or after it."""
    features = _build_bot_features()
    sessions = with_features(
        scratch_table(aggregate_session_behaviour(events), "sessions").withColumns(
            features
        ),
        list(features),
    )
    labelled = sessions.filter(
        in_time_range("started", None, cutoff) & isnotnull("flagged")
    )
    train_df = labelled.select(
        "features", col("flagged").alias("label"), lit(1).alias("weight")
    )
    scored = with_probability(
        sessions.filter(in_time_range("started", cutoff, None)), train_df, "bot_score"
    )
    return scored.select(*SESSION_KEY, "events", "flagged", "bot_score")


def bot_session_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score sessions in the ROI period by time per page, page depth and ad activity, training on earlier sessions."""
    return score_bot_sessions(
        Tables(spark, data_dir, settings.sites).client_events(), settings.roi_start
    )
