"""Unit tests for column expressions and date arithmetic, using hand-computed cases."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, date_add, lit

from inkmeter import Settings
from inkmeter.functions import dates, numbers, params, parsing, text
from inkmeter.periods import (
    DateRange,
    LocalClock,
    last_complete_week,
    report_ranges,
    shard_suffix,
)
from inkmeter.sources.schemas import ANALYTICS_EVENTS
from tests.madeup import EDGE_CASE_SITE_NAMES


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression over the given values."""

    def evaluate(expression, values, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in input_df.select(expression(col("x"))).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def check_cases(expression, cases, data_type="string"):
        assert dict(zip(cases, apply(expression, cases, data_type))) == cases

    return check_cases


def test_clean_url_removes_duplicate_scheme_in_single_pass(check):
    check(
        text.clean_url,
        {
            "https://https://h/a": "https://h/a",
            "https://" * 3 + "h": "https://https://h",
            None: None,
        },
    )


def test_url_category_is_fourth_segment_or_homepage(check):
    cases = {"https://h/Food/a": "Food", "https://h/?p=1": "?p=1", "h/a/b/c": "c"}
    check(
        text.url_category,
        {
            **cases,
            **dict.fromkeys(
                [None, "", "https://h", "https://h/", "https://h//a"], "homepage"
            ),
        },
    )


def test_page_address_strips_query_and_fragment(check):
    check(
        text.page_address,
        {"/a?b#c": "/a", "/a#b?c": "/a", "?a": "", "/a": "/a", None: None},
    )


def test_referrer_source(check):
    hosts = {"https://WWW.www.A.b:80/x": "www.a.b", "app://c?u=http://d": "c"}
    check(
        text.referrer_source,
        {
            **hosts,
            None: "(direct)",
            "": "(direct)",
            "a.b": "(other)",
            "h://www./": "(other)",
        },
    )


def test_capitalizes_only_first_character(check):
    check(
        text.capitalize_label,
        {"éclora VILLE": "Éclora ville", "ΟΣ": "Ος", "İX": "İx", "": "", None: None},
    )


def test_html_is_escaped_once(check):
    check(text.escape_html, {'<a b="&lt;">\'': "&lt;a b=&#34;&amp;lt;&#34;&gt;&#39;"})


def test_template_preserves_percent_and_dollar_signs(check):
    check(
        lambda x: text.fill_template("100% $a, ${a}s $$5", ["a"], lambda name: x),
        {"%s$a": "100% %s$a, %s$as $5"},
    )
    with pytest.raises(ValueError, match="nonsense"):
        text.fill_template("$nonsense", ["a"], col)


def test_site_folder_names_are_short_path_safe_and_unique(apply):
    names = [*EDGE_CASE_SITE_NAMES, "é <q>/ ", "a+b%20", "a\n", "north-2"]
    folders = apply(text.site_folder, names)
    assert all(re.fullmatch("[a-z0-9.-]{1,73}", folder) for folder in folders)
    assert len(set(folders)) == len(names) and folders[-1] == "north-2"


def test_plain_text_strips_markup(check):
    cases = {
        "<em>Caf&eacute;</em> &AMP; m&#233;re": " café  & mére",
        "1 < 2 &apos; &#99999999;": "1 < 2    ",
    }
    check(text.plain_text, cases)


def test_duration_is_rounded_down_and_does_not_wrap(check):
    check(
        dates.format_duration,
        {95.0: "1:35", 59.99: "0:59", 3725.9: "62:05", -0.5: "-1:59", None: None},
        "double",
    )


def test_period_labels(check):
    check(
        lambda x: dates.format_period_label(x, date_add(x, 6)),
        {date(2025, 7, 28): "July 28 - August 03, 2025"},
        "date",
    )
    check(
        dates.format_day_label, {date(2025, 7, 31): "Thursday, July 31, 2025"}, "date"
    )


def test_week_starts_on_monday_including_pre_epoch_dates(check):
    check(
        dates.week_start,
        {date(2025, 11, 2): date(2025, 10, 27), date(1969, 12, 31): date(1969, 12, 29)},
        "date",
    )


@pytest.mark.parametrize(
    "zone",
    [
        "America/Toronto",
        "Australia/Lord_Howe",
        "Asia/Kathmandu",
        "Atlantic/Azores",
        "UTC",
    ],
)
def test_local_time_matches_zoneinfo(apply, zone):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=45 * step) for step in range(24_000)
    ]
    local_times = apply(
        lambda x: dates.local_time("x", LocalClock(zone, datetime(2025, 11, 4))),
        timestamps,
        "timestamp_ntz",
    )
    assert local_times == [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for ts in timestamps
    ]


def test_epoch_micros_are_exact(check):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
        datetime(2025, 10, 5, 2, 15, 0, 1): 1759630500000001,
    }
    check(lambda x: dates.epoch_micros("x"), cases, "timestamp_ntz")


@pytest.mark.parametrize("half_even", [False, True])
def test_quotients_are_rounded_exactly(spark, half_even):
    pairs = [
        (numerator, denominator)
        for numerator in [*range(-260, 260), 10**13 + 1]
        for denominator in (-8, 0, 3, 8, 200)
    ]
    rounded = numbers.round_quotient(col("top"), col("bottom"), 2, half_even)
    actual = [
        row[0]
        for row in spark.createDataFrame(pairs, "top long, bottom long")
        .select(rounded)
        .collect()
    ]
    rounding_mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    expected = [
        (
            float(
                (Decimal(numerator) / denominator).quantize(
                    Decimal("0.01"), rounding_mode
                )
            )
            if denominator
            else None
        )
        for numerator, denominator in pairs
    ]
    assert actual == expected


def test_money_sum_is_exact_and_order_independent(spark, apply):
    amounts = [round(random.Random(seed).uniform(-1, 5), 6) for seed in range(2000)]
    df = spark.createDataFrame([(amount,) for amount in amounts], "x double")
    totals = {
        df.repartition(num_partitions).agg(numbers.money_sum("x")).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert totals == {float(sum(Decimal(str(amount)) for amount in amounts))}
    assert apply(numbers.money_sum, [0.1, 0.2, -0.3], "double") == [0.0]
    assert apply(numbers.money_sum, [None], "double") == [0.0]


@pytest.mark.parametrize("amount", [1e-13, 1e25, 1e305])
def test_money_sum_handles_extreme_magnitudes(apply, amount):
    assert apply(numbers.money_sum, [amount, amount], "double") == [
        pytest.approx(2 * amount, abs=0)
    ]


def test_ratios_and_rates(check):
    check(lambda x: numbers.safe_ratio(lit(1), x), {4: 0.25, 0: None}, "long")
    check(lambda x: numbers.safe_ratio(lit(1), x, default=0), {0: 0.0}, "long")
    check(
        lambda x: numbers.rate_lookup(x, {"a": 5, "b": None}),
        {"a": 5.0, "A": 0.0, "b": 0.0, None: 0.0},
    )


def test_trend_thresholds_are_strict_and_unrounded(check):
    cases = {11_000: "normal", 9_000: "normal", 11_004: "high", 8_999: "low"}
    check(
        lambda x: numbers.trend_label(numbers.percent_change(x, lit(10_000)), 10),
        cases,
        "long",
    )
    check(lambda x: numbers.percent_change(x, lit(0)), {5: 0.0}, "long")


def test_extract_event_param_uses_first_matching_entry(apply):
    param_lists = [
        [("k", (None, 1)), ("k", (None, 2))],
        [("k", ("1", None)), ("k", (None, 2))],
        [None, ("k", (None, 3))],
        [],
        None,
    ]
    actual = apply(
        lambda x: params.extract_event_param(x, "k"),
        param_lists,
        ANALYTICS_EVENTS["event_params"],
    )
    assert actual == [1, None, 3, None, None]


def test_invalid_publish_times_parse_to_null(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-10-05T02:15:00": datetime(2025, 10, 5, 2, 15),
    }
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-01-01 23:59:60",
        "2025-01-01 10:00",
        "2025-01-01T10:00:00Z",
        "2025-01-01\n",
    ]
    check(
        lambda x: parsing.parse_time(x, parsing.PUBLISH_TIME_PATTERN),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_uint32_parsing_is_strict(check):
    invalid = dict.fromkeys(["4294967296", "-1", "8.0", ""])
    check(parsing.parse_uint32, {"0" * 30 + "7": 7, "4294967295": 2**32 - 1, **invalid})


def test_float_parsing_is_strict(check):
    invalid = dict.fromkeys(["1e39", "NaN", "1d", "."])
    check(
        lambda x: parsing.parse_finite(x, "float"),
        {"+.5e1": 5.0, "1e-60": 0.0, **invalid},
    )


def test_report_periods_use_local_date():
    week = DateRange(date(2025, 7, 28), date(2025, 8, 4))
    assert (
        last_complete_week(date(2025, 8, 4))
        == last_complete_week(date(2025, 8, 10))
        == week
    )
    assert report_ranges(week.last, 28) == (DateRange(date(2025, 7, 7), week.end), week)
    assert shard_suffix(week.last) == "20250803"
    assert Settings(run_time=datetime(2024, 1, 8, 4, 30)).run_date == date(2024, 1, 7)
    assert Settings(run_time=datetime(2024, 7, 8, 4, 30)).run_date == date(2024, 7, 8)


def test_settings_are_normalized_and_validated():
    settings = Settings(
        run_time=datetime.fromisoformat("2025-11-04T06:00-05:00"), sites="a"
    )
    assert (settings.run_time, settings.sites) == (datetime(2025, 11, 4, 11), ("a",))
    with pytest.raises(ValueError, match="lookback"):
        Settings(lookback=0)
