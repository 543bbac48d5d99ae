"""Parse raw JSON lines from the collector and validate them against the event schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

from inkmeter.functions.parsing import (
    EVENT_TIME_PATTERN,
    parse_finite,
    parse_flag,
    parse_int64,
    parse_time,
)
from inkmeter.keys import SITE
from inkmeter.sources.schemas import EVENT_FIELDS

OK = "ok"
INVALID = "invalid"
MALFORMED = "malformed"
REQUIRED_FIELDS = ("timestamp", SITE)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _event_struct_ddl(data_type: str) -> str:
    return "struct<" + ",".join(f"`{name}`:{data_type}" for name in EVENT_FIELDS) + ">"


def _parse_fields_as_strings(payload: Column) -> Column:
    """Parse the payload's fields as strings, returning null unless it is exactly one valid JSON object.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect that, the payload
    is wrapped in an array between two sentinels, which it cannot forge because they contain its own hash.
    """
    payload_hash = xxhash64(payload).cast("string")
    sentinel = concat(lit('{"url":"'), payload_hash, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "rejected"}
    parsed = from_json(
        wrapped_json,
        f"items array<{_event_struct_ddl('string')}>, rejected string",
        options,
    )

    def unwrap_payload(wrapper: Column) -> Column:
        first, fields, last = (get(wrapper["items"], i) for i in range(3))
        is_well_formed = wrapper["rejected"].isNull() & (size(wrapper["items"]) == 3)
        return when(
            is_well_formed
            & (first["url"] == payload_hash)
            & (last["url"] == first["url"]),
            fields,
        )

    return transform(array(parsed), unwrap_payload)[0]


def _cast_field(name: str) -> Column:
    """Cast a field to its declared type, returning null if it is missing or invalid."""
    text = col("_text")[name]
    variant = col("_kinds")[name]
    is_string = (schema_of_variant(variant) == "STRING") & (
        variant.cast("string") == text
    )
    match EVENT_FIELDS[name]:
        case "timestamp_ntz":
            return parse_time(text, EVENT_TIME_PATTERN)
        case "bigint":
            return parse_int64(text)
        case "double":
            return parse_finite(text)
        case "boolean":
            return when(~is_string, parse_flag(text))
        case _:
            return when(is_string, text)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed event columns, which are null unless the status is ``ok``.

    A line is ``malformed`` unless it is exactly one JSON object, and ``invalid`` if a required field is missing
    or any field fails type validation. Unknown fields are ignored, and duplicate keys take the last value.
    Each line is parsed twice: as strings for the values, and as variants to tell which are JSON strings.
    """
    typed = (
        lines.withColumn("_text", _parse_fields_as_strings(col("payload")))
        .withColumn(
            "_kinds",
            from_json("payload", _event_struct_ddl("variant"), _STRICT_JSON_OPTIONS),
        )
        .withColumns({name: _cast_field(name) for name in EVENT_FIELDS})
    )
    invalid_conditions = [
        (
            isnull(name)
            if name in REQUIRED_FIELDS
            else isnull(name) & col("_text")[name].isNotNull()
        )
        for name in EVENT_FIELDS
    ]
    status = (
        when(isnull("_text"), MALFORMED)
        .when(reduce(or_, invalid_conditions), INVALID)
        .otherwise(OK)
    )
    event_cols = [
        when(col("status") == OK, col(name)).alias(name) for name in EVENT_FIELDS
    ]
    return typed.withColumn("status", status).select(
        *lines.columns, "status", *event_cols
    )
