"""Input schemas, declared as mappings from column name to Spark type. All timestamps are in UTC."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform, unix_micros, when

from inkmeter.functions.dates import EPOCH, MICROSECOND, interval_literal, instant

Schema = Mapping[str, str]

# Fields sent by the browser. Rows that match on all of them are duplicate deliveries of the same event.
EVENT_FIELDS: Schema = {
    "timestamp": "timestamp_ntz",
    "session_start": "timestamp_ntz",
    "property_name": "string",
    "wp_post_id": "bigint",
    "type": "string",
    "revenue": "double",
    "user_id": "string",
    "page_view_id": "string",
    "session_id": "string",
    "is_bot": "boolean",
    "url": "string",
}

CLIENT_EVENTS: Schema = {**EVENT_FIELDS, "received_at": "timestamp_ntz"}

ANALYTICS_EVENTS: Schema = {
    "event_date": "date",
    "property_name": "string",
    "event_name": "string",
    "user_pseudo_id": "string",
    "event_params": "array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>",
    "event_timestamp": "timestamp_ntz",
}

POST_ATTRIBUTES: Schema = {
    "post_type": "string",
    "wp_publish_date": "timestamp_ntz",
    "author_display_name": "string",
    "article_title": "string",
    "lexeme_count": "bigint",
    "sentiment": "float",
    "permalink": "string",
}

POST_METADATA: Schema = {
    "property_name": "string",
    "wp_post_id": "bigint",
    **POST_ATTRIBUTES,
}

POST_REVISIONS: Schema = {
    "revision_id": "bigint",
    "property_name": "string",
    "wp_post_id": "bigint",
    "revised_at": "timestamp_ntz",
    "is_deleted": "boolean",
    **dict.fromkeys(POST_ATTRIBUTES, "string"),
}

EVENT_LINES: Schema = {
    "line_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

SITE_SETTINGS: Schema = {
    "property_name": "string",
    "blended_ecpm": "double",
    "in_roi": "boolean",
}

TABLES: Mapping[str, Schema] = {
    "client_events": CLIENT_EVENTS,
    "analytics_events": ANALYTICS_EVENTS,
    "post_metadata": POST_METADATA,
    "post_revisions": POST_REVISIONS,
    "event_lines": EVENT_LINES,
    "site_settings": SITE_SETTINGS,
}


class SourceValidationError(RuntimeError):
    """Raised when an input is missing or does not match its declared schema."""


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _cast_column(name: str, source_type: str, target_type: str) -> Column | str:
    if source_type == target_type:
        return name
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # A plain cast would use the session time zone instead of UTC.
        return (
            instant(EPOCH) + unix_micros(name) * interval_literal(MICROSECOND)
        ).alias(name)
    if name == "event_params":
        return transform(name, _conform_event_param).alias(name)
    return col(name).cast(target_type)


def _conform_event_param(entry: Column) -> Column:
    """Keep only ``string_value`` and ``int_value``; third-party analytics exports may include other value types."""
    string_value = entry["value"]["string_value"]
    int_value = entry["value"]["int_value"].cast("bigint")
    value = struct(string_value.alias("string_value"), int_value.alias("int_value"))
    return when(
        entry.isNotNull(), struct(entry["key"].alias("key"), value.alias("value"))
    )


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str = "the input"
) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types, such as a 0/1 flag to boolean."""
    source_types = dict(df.dtypes)
    if missing := [name for name in schema if name not in source_types]:
        raise SourceValidationError(f"{source} lacks the columns {missing}")
    if list(source_types.items()) == list(schema.items()):
        return df
    return df.select(
        *(
            _cast_column(name, source_types[name], target_type)
            for name, target_type in schema.items()
        )
    )
