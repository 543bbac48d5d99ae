"""Synthetic test data. All sites, names, IDs and malformed values are fictional."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from inkmeter.sources.schemas import ANALYTICS_EVENTS, EVENT_FIELDS, TABLES

NOON = datetime(2025, 10, 28, 12)

_PARAM_VALUE_TYPE = pa.struct(
    [("string_value", pa.string()), ("int_value", pa.int64())]
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    ANALYTICS_EVENTS["event_params"]: pa.list_(
        pa.struct([("key", pa.string()), ("value", _PARAM_VALUE_TYPE)])
    ),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in TABLES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict] | None) -> str:
    """Write all input tables as Parquet, skipping those passed as ``None``."""
    tables = {**dict.fromkeys(TABLES, []), "site_settings": [site("a", 5.0)], **tables}
    for name, rows in tables.items():
        if rows is not None:
            write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def later(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def site(name: str, rate: float | None = None, in_roi: bool = True) -> dict:
    return {"property_name": name, "blended_ecpm": rate, "in_roi": in_roi}


def make_event(
    kind: str | None = "page_impression", at: datetime = NOON, **values
) -> dict:
    defaults = {
        "property_name": "a",
        "wp_post_id": 1,
        "user_id": "u",
        "page_view_id": "v",
        "session_id": "s",
    }
    timestamps = {"timestamp": at, "session_start": at, "received_at": at}
    return {
        **defaults,
        **timestamps,
        "type": kind,
        "revenue": None,
        "is_bot": False,
        "url": "/page",
        **values,
    }


def post(number: int = 1, **values) -> dict:
    defaults = {
        "post_type": "post",
        "wp_publish_date": datetime(2025, 10, 1),
        "permalink": "https://a.example/food/x/",
    }
    return {"property_name": "a", "wp_post_id": number, **defaults, **values}


def make_revision(number: int, at: datetime = NOON, **values) -> dict:
    defaults = {
        "property_name": "a",
        "wp_post_id": 1,
        "is_deleted": False,
        "post_type": "post",
    }
    return {"revision_id": number, "revised_at": at, **defaults, **values}


def param(key: str | None, value: int | str | None) -> dict:
    return {
        "key": key,
        "value": {"string_value" if isinstance(value, str) else "int_value": value},
    }


def make_analytics_event(
    name: str,
    day: date = NOON.date(),
    user: str | None = "u",
    site_name: str = "a",
    **params,
) -> dict:
    base_fields = {
        "event_date": day,
        "property_name": site_name,
        "event_name": name,
        "user_pseudo_id": user,
    }
    return {
        **base_fields,
        "event_timestamp": NOON,
        "event_params": [param(*entry) for entry in params.items()],
    }


SITES = ["a", "a", "a", "b", "b", "é<&'\"> /=%*", "A", ""]
# Names that exceed directory name length limits, or differ only by suffix or case.
EDGE_CASE_SITE_NAMES = ["n" * 1000, "n" * 999 + "m", "网" * 100, "a", "A", "", "../x\n"]
TEXTS = [
    None,
    "",
    " ",
    "Ann Lee",
    " ann lee ",
    "ÉVA",
    "éva",
    'say "hi", \\ ok',
    "one\r\ntwo\rthree\n",
    "😀" * 2000,
    "#",
]
LINKS = [
    None,
    "",
    "https://a.example",
    "https://a.example/food/x/",
    "https://https://a.example/food/x/",
    "https://https://https://a.example/Food/y/",
    "https://a.example/?p=3",
    "a.example/b/c/d",
]

# Window, day and week boundaries, plus one timestamp inside a DST transition in the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 10, 21, 11),
    datetime(2025, 10, 20, 11),
    datetime(2025, 10, 5, 2, 15),
    datetime(2025, 10, 6, 4),
    datetime(2025, 10, 27, 4),
    datetime(2025, 10, 28),
    datetime(2025, 11, 2, 6),
    datetime(2025, 11, 3),
    datetime(2025, 11, 3, 5),
    datetime(2025, 11, 3, 11),
    datetime(2025, 11, 4, 11),
    datetime(2024, 3, 10, 7),
]
OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    0.999999,
    1,
    7,
    59.999999,
    60,
    600,
    600.000001,
    1800,
    1800.000001,
    3600,
    86400,
]


def _random_timestamp(choice) -> datetime:
    return choice(BOUNDARY_TIMESTAMPS) + choice([1, -1]) * timedelta(
        seconds=choice(OFFSET_SECONDS)
    )


def _generate_edge_case_event(choice) -> dict:
    event_time = _random_timestamp(choice)
    return make_event(
        choice(
            ["page_impression"] * 5
            + ["ad_impression"] * 4
            + ["ad_click", "ad_click", "AD_CLICK", "scroll", None]
        ),
        event_time,
        session_start=choice(
            [
                event_time,
                event_time,
                event_time - timedelta(hours=1),
                _random_timestamp(choice),
                None,
            ]
        ),
        received_at=event_time
        + timedelta(seconds=choice([*OFFSET_SECONDS, -1e-6, 14 * 86400, 6 * 86400])),
        property_name=choice(SITES),
        wp_post_id=choice([1] * 8 + [None, 0, -1, 2**40, *range(2, 16)]),
        revenue=choice([None, 0.0, 0.1, 0.2, -0.3, 0.004321, 0.00000001, 1234.5]),
        user_id=choice(
            ["hot"] * 15
            + [None, "", "0", "0000", "00x", "😀", "～", *(f"u{n}" for n in range(30))]
        ),
        page_view_id=choice(["hot"] * 30 + [None, "", *(f"v{n}" for n in range(60))]),
        session_id=choice(["hot"] * 30 + [None, "", *(f"s{n}" for n in range(60))]),
        is_bot=choice([False] * 10 + [True, None]),
        url=choice(["/x", "/x", "/x", "/x?q#f", "/y#f?q", "?q", "", None]),
    )


def _generate_edge_case_analytics_event(choice) -> dict:
    entries = [
        *[
            param("ga_session_id", choice([1, 2, 3, -4, "5", None]))
            for _ in range(choice([0, 1, 1, 1, 2]))
        ],
        *[
            param(
                "engagement_time_msec",
                choice([0, 5, 300, 30_000, -700, 9**9, "8", None]),
            )
            for _ in range(choice([0, 1, 2]))
        ],
        param(
            "page_location",
            choice(
                [*LINKS, "https://a.example/food/x/?utm#top", "https://a.example#?"]
            ),
        ),
        param(
            "page_referrer",
            choice(
                [
                    None,
                    "",
                    "x",
                    "://",
                    "app://WWW.www.A.b:80/",
                    "http://www./",
                    "h://c?d://e",
                ]
            ),
        ),
        choice(
            [
                None,
                param(None, 1),
                {"key": "ga_session_id", "value": None},
                param("", ""),
            ]
        ),
    ]
    rotation = choice(range(len(entries)))
    name = choice(
        [
            "session_start",
            "page_view",
            "user_engagement",
            "user_engagement",
            "Page_View",
        ]
    )
    row = make_analytics_event(
        name,
        _random_timestamp(choice).date(),
        choice(["p", "q", "p_1", "", None]),
        choice(SITES[:-2] + [""]),
    )
    return {
        **row,
        "event_params": choice(
            [entries[rotation:] + entries[:rotation]] * 10 + [[], None]
        ),
    }


def _generate_edge_case_post(choice, site_name: str, number: int) -> dict:
    return post(
        number,
        property_name=site_name,
        post_type=(
            choice(["post"] * 6 + ["page", "Page", "page ", "contest", "", None])
            if number != 1
            else "post"
        ),
        wp_publish_date=choice(
            [
                None,
                datetime(1970, 1, 1),
                datetime(2025, 9, 20),
                _random_timestamp(choice),
                _random_timestamp(choice),
            ]
        ),
        author_display_name=choice(TEXTS),
        article_title=choice(TEXTS),
        lexeme_count=choice([None, 0, 1, 399, 400, 999, 1000, 2**32 - 1]),
        sentiment=choice([None, float("nan"), -0.25, 0.25, 0.1, 0.3, -1.0, 0.0, 0.7]),
        permalink=choice(LINKS),
    )


def _generate_edge_case_revision(choice, number: int) -> dict:
    return make_revision(
        number,
        _random_timestamp(choice),
        property_name=choice(SITES),
        wp_post_id=choice([1] * 6 + [99, *range(2, 9)]),
        is_deleted=choice([False, False, False, True]),
        author_display_name=choice([None, "", "Ann Lee", "ann lee"]),
        wp_publish_date=choice(
            [
                None,
                "",
                " 2024-02-29 ",
                "2025-02-29",
                "2025-01-02T03:04:05",
                "2025-1-2",
                "2025-01-02 24:00:00",
            ]
        ),
        lexeme_count=choice(
            [
                None,
                "",
                " 7 ",
                "7\n",
                "+7",
                "007",
                "4294967295",
                "4294967296",
                "9" * 30,
                "٧",
            ]
        ),
        sentiment=choice(
            [
                None,
                "",
                ".5",
                "5.",
                "-1e-3",
                "1e39",
                "1f",
                "Infinity",
                "NaN",
                "0x1p3",
                " +0.25 ",
            ]
        ),
    )


def generate_edge_case_tables(seed: int, events: int = 3000) -> dict[str, list[dict]]:
    """Generate tables with many ties, boundary timestamps, nulls, duplicates, unusual strings and skewed IDs."""
    choice = random.Random(seed).choice
    client_events = [_generate_edge_case_event(choice) for _ in range(events)]
    duplicates = [
        {**row, "received_at": choice([row["received_at"], _random_timestamp(choice)])}
        for row in client_events[::10]
    ]
    revisions = [
        _generate_edge_case_revision(choice, number) for number in range(events // 10)
    ]
    payloads = [
        json.dumps({name: row[name] for name in EVENT_FIELDS}, default=str)
        for row in client_events[:50]
    ]
    lines = enumerate([*payloads, None, "", "[]", payloads[0][:-9], "{}"])
    return {
        "client_events": client_events + duplicates + client_events[:1] * 50,
        "analytics_events": [
            _generate_edge_case_analytics_event(choice) for _ in range(events // 2)
        ],
        "post_metadata": [
            _generate_edge_case_post(choice, name, number)
            for name in sorted(set(SITES))
            for number in range(-1, 15)
        ],
        "post_revisions": revisions + revisions[::7],
        "event_lines": [
            {"line_id": line_id, "received_at": NOON, "payload": payload}
            for line_id, payload in lines
        ],
        "site_settings": [
            site("a", 5.42),
            site("b"),
            site(SITES[5], 0.0),
            site("", 1.5, False),
            site("idle", 2.0),
        ],
    }
