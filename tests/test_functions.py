"""Tests for column expressions and date parameters."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourbook.functions.dates import month_label, strict_date, week_start
from hourbook.functions.durations import duration_seconds
from hourbook.functions.measures import (
    billing_amount,
    hours,
    safe_ratio,
    multiply_seconds,
)
from hourbook.functions.text import (
    blank_if_missing,
    classification_label,
    strict_integer,
)
from hourbook.parameters import DATE_PATTERN, Period, parse_date

few_examples = hypothesis.settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def test_valid_durations_parse_to_seconds(spark):
    cases = {
        "01:30:00": 5400,
        "1:2:3": 3723,
        "25:00:00": 90000,
        "838:59:59": 3020399,
        "-838:59:59.999999": -3020399,
        "-00:30:00": -1800,
        "-1:00:00": -3600,
        "-00:00:01.9": -1,
        "007:0:09": 25209,
    }
    assert_expression_results(spark, duration_seconds("text"), "text string", cases)


def test_malformed_durations_are_null(spark):
    inputs = [
        "07:30",
        "00:60:00",
        "00:00:60",
        "839:00:00",
        "0001:00:00",
        "7.5",
        "",
        None,
    ]
    inputs += [" 1:00:00", "01:00:00 ", "01:00:00\n", "1:0:0.", "1:0:0.1234567"]
    inputs += ["+1:00:00", "--1:0:0", "٠١:00:00"]
    assert_expression_results(
        spark, duration_seconds("text"), "text string", dict.fromkeys(inputs)
    )


def test_duration_parsing_matches_reference_implementation(spark):
    def parse_duration(text):
        sign, h, m, s = re.fullmatch(r"(-?)(\d+):(\d+):(\d+)", text).groups()
        is_valid = int(h) <= 838 and int(m) <= 59 and int(s) <= 59
        return (
            int(f"{sign}{int(h) * 3600 + int(m) * 60 + int(s)}") if is_valid else None
        )

    widths = (1, 2, 3)
    inputs = [
        f"{sign}{n:0{w}d}:07:9"
        for n in range(1000)
        for w in widths
        for sign in ("", "-")
    ]
    inputs += [
        f"{m:02d}:{m:02d}:{s:0{w}d}"
        for m in range(100)
        for s in range(100)
        for w in (1, 2)
    ]
    assert evaluate_expression(
        spark, duration_seconds("t"), "t string", inputs
    ) == list(map(parse_duration, inputs))


@few_examples
@hypothesis.given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(0, 10**9)), min_size=100
    )
)
def test_hours_and_amounts_are_rounded_once(spark, pairs):
    def to_rounded_hours(value, scale):
        with localcontext(prec=60):
            return (Decimal(value) / 3600).quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP
            )

    rows = [(seconds, Decimal(cents) / 100) for seconds, cents in pairs]
    hours_and_amount = F.struct(
        hours("s"), billing_amount(multiply_seconds("s", "rate"))
    )
    assert evaluate_expression(
        spark, hours_and_amount, "s long, rate decimal(10,2)", rows
    ) == [
        (to_rounded_hours(seconds, 4), to_rounded_hours(seconds * rate, 6))
        for seconds, rate in rows
    ]


def test_safe_ratio_requires_positive_denominator(spark):
    cases = {
        (1, 4): 0.25,
        (1, 0): None,
        (1, -2): None,
        (None, 2): None,
        (1, None): None,
    }
    assert_expression_results(spark, safe_ratio("a", "b"), "a long, b long", cases)


def test_blank_if_missing_preserves_zero(spark):
    cases = {Decimal(0): "0.0000", Decimal("-0.5"): "-0.5000", None: ""}
    assert_expression_results(spark, blank_if_missing("h"), "h decimal(20,4)", cases)


def test_classification_label_only_trims_spaces_and_lowercases_ascii(spark):
    cases = {" Fixed PRICE ": "fixed price", "\tÉté": "\tÉté", None: ""}
    assert_expression_results(
        spark, classification_label(), "project_classification string", cases
    )


def test_strict_integer_parses_only_valid_in_range_values(spark):
    cases = {"-2147483648": -(2**31), "0" * 30 + "7": 7, "-0": 0}
    cases |= dict.fromkeys(["2147483648", "+1", " 1", "1.0", "1e3", "1\n", "-", "٣"])
    assert_expression_results(spark, strict_integer("t", "int"), "t string", cases)


INVALID_DATES = [
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "24-01-01",
    "20240101",
    "2024-01",
    "",
]
INVALID_DATES += [
    "2024-01-01 ",
    "2024-01-01\n",
    "2024-01-01T00",
    "2024-01-31' OR '1'='1",
    None,
]


def test_date_validation_is_consistent_between_spark_and_python(spark):
    valid_dates = {"2024-02-29": date(2024, 2, 29), "2023-7-3": date(2023, 7, 3)}
    assert_expression_results(
        spark,
        strict_date("t", DATE_PATTERN),
        "t string",
        valid_dates | dict.fromkeys(INVALID_DATES),
    )
    assert {text: parse_date(text) for text in valid_dates} == valid_dates
    for text in INVALID_DATES:
        with pytest.raises(ValueError, match="start must be"):
            Period.parse(text, "2024-01-01")


def test_date_parsing_and_period_constructors():
    assert parse_date(datetime(2024, 1, 2, 3)) == date(2024, 1, 2)
    assert Period.ending(date(2024, 3, 1), 3) == Period.parse(
        "2024-02-28", "2024-03-01"
    )
    assert Period.year(2024) == Period.parse("2024-1-1", "2024-12-31")


def test_calendar_labels_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    cases = {
        date(2025, 1, 1): ("2025-01", date(2024, 12, 30)),
        date(2018, 11, 4): ("2018-11", date(2018, 10, 29)),
        None: ("undated", None),
    }
    assert_expression_results(
        spark, F.struct(month_label(), week_start()), "task_date date", cases
    )
