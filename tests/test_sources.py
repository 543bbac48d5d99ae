"""Tests for reading tables, shards, JSON lines and databases."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inkmeter import Tables
from inkmeter.jobs.analytics_shards import analytics_shard_scan
from inkmeter.jobs.event_ingest import client_events_ingest
from inkmeter.periods import DateRange
from inkmeter.plans.engagement.summary import (
    analytics_params_flatten,
    engagement_summary,
)
from inkmeter.plans.tracking.trackers import events_preview
from inkmeter.sources.schemas import CLIENT_EVENTS, EVENT_FIELDS, SourceValidationError
from inkmeter.sources.shards import read_date_shards, write_date_shards
from tests.compare import assert_rows_equal, run_duckdb_query, collect_rows
from tests.madeup import EDGE_CASE_SITE_NAMES, NOON, make_analytics_event, make_event


def test_preview_returns_subset_of_source_rows(spark, small_data):
    preview_rows = collect_rows(events_preview(spark, small_data))
    assert len(preview_rows) == 100
    assert not Counter(preview_rows) - Counter(
        run_duckdb_query(small_data, "SELECT * FROM client_events").fetchall()
    )


def test_missing_tables_and_columns_raise_validation_errors(spark, tmp_path):
    with pytest.raises(SourceValidationError, match="client_events was not found"):
        events_preview(spark, str(tmp_path))
    pq.write_table(
        pa.Table.from_pylist([make_event(revenue=1.0)]).drop_columns("is_bot"),
        tmp_path / "client_events.parquet",
    )
    with pytest.raises(SourceValidationError, match=r"lacks the columns \['is_bot'\]"):
        events_preview(spark, str(tmp_path))


def test_source_types_are_cast_to_expected_schema(spark, tmp_path):
    raw_event = make_event(
        timestamp=NOON.replace(tzinfo=UTC),
        is_bot=0,
        user_id=42,
        revenue=3,
        extra="ignored",
    )
    pq.write_table(
        pa.Table.from_pylist([raw_event]), tmp_path / "client_events.parquet"
    )
    events_df = events_preview(spark, str(tmp_path))
    assert events_df.dtypes == list(CLIENT_EVENTS.items())
    assert events_df.first().asDict() == make_event(user_id="42", revenue=3.0)

    extended_params = [
        {
            "key": "ga_session_id",
            "value": {"double_value": 0.5, "int_value": 7, "string_value": "x"},
        }
    ]
    pq.write_table(
        pa.Table.from_pylist(
            [make_analytics_event("page_view") | {"event_params": extended_params}]
        ),
        tmp_path / "analytics_events.parquet",
    )
    assert analytics_params_flatten(spark, str(tmp_path)).first().session_key == "u_7"


def test_shards_round_trip_and_are_pruned_by_date_range(spark, awkward_data, tmp_path):
    tables = Tables(spark, awkward_data)
    week = DateRange(date(2025, 10, 27), date(2025, 11, 3))
    write_date_shards(tables.analytics_events(), str(tmp_path))
    shards_df = read_date_shards(spark, str(tmp_path), week)
    assert_rows_equal(shards_df.drop("table_suffix"), tables.analytics_events(week))
    assert all(
        "20251027" <= re.search(r"table_suffix=(\d+)", path)[1] <= "20251102"
        for path in shards_df.inputFiles()
    )
    for range_without_data in (
        DateRange(date(2001, 1, 1), date(2001, 2, 1)),
        DateRange(week.start, week.start),
    ):
        assert read_date_shards(spark, str(tmp_path), range_without_data).isEmpty()


def test_overwriting_a_shard_preserves_other_shards(spark, make_data, tmp_path):
    monday = date(2025, 10, 27)
    tuesday = date(2025, 10, 28)
    initial_rows = [
        make_analytics_event("old", day, site_name=name)
        for day in (monday, tuesday)
        for name in ("1", "01")
    ]
    for rows in (initial_rows, [make_analytics_event("new", monday, site_name="1")]):
        write_date_shards(
            Tables(spark, make_data(analytics_events=rows)).analytics_events(),
            str(tmp_path),
        )
    result_df = read_date_shards(spark, str(tmp_path), DateRange.ending_on(tuesday, 5))
    expected = [
        ("1", monday, "new"),
        ("1", tuesday, "old"),
        ("01", monday, "old"),
        ("01", tuesday, "old"),
    ]
    assert_rows_equal(
        result_df.select("property_name", "event_date", "event_name"), expected
    )


def test_shards_preserve_edge_case_site_names(spark, make_data):
    events = [
        make_analytics_event("page_view", site_name=name)
        for name in EDGE_CASE_SITE_NAMES
    ]
    result_df = analytics_shard_scan(spark, make_data(analytics_events=events))
    assert_rows_equal(
        result_df.select("property_name", "events"),
        [(name, 1) for name in EDGE_CASE_SITE_NAMES],
    )


def test_engagement_from_shards_matches_unsharded_source(spark, awkward_data, tmp_path):
    write_date_shards(
        Tables(spark, awkward_data).analytics_events(),
        str(tmp_path / "analytics_events.parquet"),
    )
    sharded_df = engagement_summary(spark, str(tmp_path))
    # Corrupt a later day's shards so the read succeeds only if partition pruning skips them.
    for shard_path in tmp_path.rglob("table_suffix=20251104/part-*"):
        shard_path.write_text("spoilt for this test")
    assert_rows_equal(sharded_df, engagement_summary(spark, awkward_data))


def parse_json_value(value, data_type: str):
    """Convert a JSON value to its declared type, raising ``ValueError`` if it is invalid for that type."""
    text = value if isinstance(value, str) else json.dumps(value)
    if value is None or (data_type == "string" and isinstance(value, str)):
        return value
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        return datetime.fromisoformat(text)
    if (
        data_type == "bigint"
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if (
        data_type == "double"
        and re.fullmatch(r"[-+.eE0-9]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    if data_type == "boolean" and json.dumps(value) in ("true", "false", "1", "0"):
        return bool(value)
    raise ValueError(value)


def parse_event_line(payload: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    null_fields = (None,) * len(EVENT_FIELDS)
    try:
        raw_fields = dict(**json.loads(payload, parse_constant=reject_constant))
    except (TypeError, ValueError):
        return ("malformed", *null_fields)
    try:
        values = {
            name: parse_json_value(raw_fields.get(name), data_type)
            for name, data_type in EVENT_FIELDS.items()
        }
    except ValueError:
        return ("invalid", *null_fields)
    return (
        ("invalid", *null_fields)
        if None in (values["timestamp"], values["property_name"])
        else ("ok", *values.values())
    )


def make_malformed_payloads() -> list[str | None]:
    """Generate synthetic JSON lines with deliberately malformed and edge-case content."""
    prefix = '{"timestamp":"2025-10-05 02:15:00","property_name":"a"'
    values = r"""
        null true false 0 1 2 1.0 1e2 1e400 -0.5 01 NaN 9223372036854775807 9223372036854775808
        "" "1" "true" "1.5" "1e-3" "NaN" "1,5" "x\/\u00e9\n\"" "\x" "\ud83d\ude00" 'x' "2025-10-05"
        [] {} [1] {"a":1} {"a":1,"a":2}
    """.split()
    values += [
        '" 1"',
        '"a\tb"',
        '"2025-02-30 00:00:00"',
        '"2025-10-05T02:15:00"',
        '"2025-10-05 02:15:00.123456"',
    ]
    values += [
        '"2025-10-05 02:15:00.1234567"',
        '"2025-10-05 02:15:00."',
        '"1000-01-01 00:00:00"',
    ]
    payloads = [
        f'{prefix},"{name}":{value}}}'
        for name in [*EVENT_FIELDS, "other", "URL", "items", "rejected"]
        for value in values
    ]
    payloads += [
        f'{prefix},"url":7,"url":"last"}}',
        f" \n{prefix}}}\r\n",
        f"[{prefix}}}]",
        f"\ufeff{prefix}}}",
    ]
    suffixes = [
        "x",
        "}",
        "]",
        "]}",
        ",",
        ",{}",
        ',"a":1',
        prefix + "}",
        "//",
        "\0",
        "]} x",
        '],"items":[{},{}',
    ]
    payloads += [f"{prefix}}}{suffix}" for suffix in suffixes]
    payloads += [None, "", " ", "null", "1", '"x"', '""', "{}", "[]", prefix + ",}"]
    rng = random.Random(1)
    valid_payload = prefix + ',"is_bot":0,"revenue":0.25,"url":"/é","more":{"b":[1]}}'
    for _ in range(1500):
        pos = rng.randrange(len(valid_payload))
        payloads.append(
            valid_payload[:pos]
            + rng.choice(["", *'{}[]",:\\ 1e'])
            + valid_payload[pos + rng.choice([0, 1, 1, 200]) :]
        )
    return payloads


@pytest.mark.parametrize("source", ["given", "awkward"])
def test_ingest_matches_reference_json_parser(spark, medium_data, make_data, source):
    lines = [
        {"line_id": n, "received_at": NOON, "payload": payload}
        for n, payload in enumerate(make_malformed_payloads())
    ]
    data_dir = medium_data if source == "given" else make_data(event_lines=lines)
    actual = sorted(collect_rows(client_events_ingest(spark, data_dir)))
    source_lines = run_duckdb_query(
        data_dir, "SELECT * FROM event_lines ORDER BY line_id"
    ).fetchall()
    mismatches = [
        (line[2], row[2])
        for line, row in zip(source_lines, actual, strict=True)
        if row != (*line[:2], *parse_event_line(line[2]))
    ]
    assert mismatches == []
