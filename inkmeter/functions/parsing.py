"""Strict parsers for string columns. Invalid values become null.

Spark's casts are lenient: they accept ``2025-1-5``, ``1.5f``, ``Infinity`` or a trailing tab. Each parser
therefore validates the entire string against its accepted formats before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

PUBLISH_TIME_PATTERN = rf"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"
EVENT_TIME_PATTERN = rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.[0-9]{{1,6}})?"
DIGITS_PATTERN = r"[0-9]+"
INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

UINT32_MAX = 2**32 - 1


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a valid UTC timestamp that matches the regex ``pattern``."""
    return _cast_if_matches(text, pattern, "timestamp_ntz")


def parse_int64(text: Column) -> Column:
    return _cast_if_matches(text, INTEGER, "long")


def parse_uint32(text: Column) -> Column:
    """Parse a digits-only string as an unsigned 32-bit integer."""
    number = _cast_if_matches(text, DIGITS_PATTERN, "long")
    return when(number <= UINT32_MAX, number)


def parse_finite(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal string as a ``float`` or ``double``, rejecting values that overflow to infinity."""
    number = _cast_if_matches(text, DECIMAL_PATTERN, data_type)
    return when(F.abs(number) < float("inf"), number)


def parse_flag(text: Column) -> Column:
    return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)
