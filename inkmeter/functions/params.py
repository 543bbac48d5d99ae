"""Column expressions for analytics events, whose attributes are stored in an array of key/value parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, concat, get, lit

# Event names sent by the third-party tracker.
PAGE_VIEW_EVENT = "page_view"
SESSION_START_EVENT = "session_start"
ENGAGEMENT_EVENT = "user_engagement"


def is_event_named(event_name: str) -> Column:
    return col("event_name") == event_name


def extract_event_param(
    params: Column, key: str, value_field: str = "int_value"
) -> Column:
    """Extract ``value_field`` from the first parameter matching ``key``. Returns null if there is no match.

    Indexing the field's array, rather than filtering whole structs, stays within codegen and lets Parquet
    prune the other nested field. For integer parameters, this avoids reading every page URL.
    """
    position = array_position(params["key"], key).cast("int")
    return get(params["value"][value_field], position - 1)


def tracker_session_id() -> Column:
    """Extract the tracker's session id. It is the session start time in seconds, so it is not unique across users."""
    return extract_event_param(col("event_params"), "ga_session_id")


def engaged_msec() -> Column:
    return extract_event_param(col("event_params"), "engagement_time_msec")


def page_location() -> Column:
    return extract_event_param(col("event_params"), "page_location", "string_value")


def page_referrer() -> Column:
    return extract_event_param(col("event_params"), "page_referrer", "string_value")


def session_key(user_id: Column, session_id: Column) -> Column:
    """Build a composite string key from the user and session ids. Returns null if either is null."""
    return concat(user_id, lit("_"), session_id.cast("string"))
