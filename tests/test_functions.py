import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.functions import numbers, text, times
from tests.feeds import DST_GAP_TIME


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input of a given type to its expected output."""

    def assert_cases(column_func, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_func(F.col("value"))).collect()
        ]
        assert results == [expected for _, expected in cases]

    return assert_cases


def test_whole_truncates_toward_zero_and_returns_null_for_overflow_or_nan(check):
    cases = [
        (2.9, 2),
        (-2.9, -2),
        (3.1e13, 31 * 10**12),
        (1e30, None),
        (math.nan, None),
    ]
    check(numbers.whole, "double", cases)


def test_money_rounds_half_up_twice(check):
    cases = [
        (2.67495, Decimal("2.68")),
        (1.005, Decimal("1.01")),
        (-1.005, Decimal("-1.01")),
        (0.1 + 0.2, Decimal("0.30")),
        (1e15, None),
        (-math.inf, None),
    ]
    check(lambda value: numbers.cents(numbers.money(value)), "double", cases)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    malformed = [
        "2021-02-30 10:00:00",
        "2021-02-03 24:00:00",
        "2021-2-3 10:00:00",
        "2021-02-03",
        "2021-02-03T10:00:00",
        "2021-02-03 10:00:00\n",
        "0000-01-01 00:00:00",
        "",
    ]
    cases = [
        ("2023-03-12 02:30:00", DST_GAP_TIME),
        *((value, None) for value in malformed),
    ]
    check(times.parse_time, "string", cases)


def test_parse_date_accepts_only_valid_dates_in_exact_format(check):
    malformed = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "29/02/2024",
        "2024-02-29 00:00:00",
    ]
    cases = [("2024-02-29", date(2024, 2, 29)), *((value, None) for value in malformed)]
    check(times.parse_date, "string", cases)


def test_session_time_zone_does_not_shift_timestamps(check):
    gap_ts = DST_GAP_TIME + timedelta(microseconds=999_999)
    check(times.time_text, "timestamp_ntz", [(gap_ts, "2023-03-12 02:30:00")])
    midnight = F.expr("TIMESTAMP_NTZ '2023-03-12 00:00:00'")
    check(
        lambda end: times.seconds_between(midnight, end),
        "timestamp_ntz",
        [(gap_ts, 9000)],
    )


def test_month_numbers_are_consecutive_across_years(check):
    cases = [
        (datetime(2021, 12, 31, 23, 59), "2022-01"),
        (datetime(2022, 1, 1), "2022-02"),
    ]
    check(
        lambda ts: times.format_month(times.month_number(ts) + 1),
        "timestamp_ntz",
        cases,
    )


@pytest.mark.parametrize(("keep_empty", "for_null"), [(True, "1||2"), (False, "1|2")])
def test_join_fields_renders_nulls_as_empty_or_skips_them(check, keep_empty, for_null):
    cases = [("x", "1|x|2"), ("", "1||2"), (None, for_null)]
    check(
        lambda value: text.join_fields([F.lit(1), value, F.lit(2)], keep_empty),
        "string",
        cases,
    )


def test_money_text_adds_thousands_separators(check):
    cases = [
        (Decimal("1234.50"), "1,234.50"),
        (Decimal("-0.05"), "-0.05"),
        (None, None),
    ]
    check(text.money_text, "decimal(18,2)", cases)
