"""Test column expressions against plain Python reference results."""

from __future__ import annotations

import math
import random
import struct
import subprocess
import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from reelrank.functions import cells, dates, scores, text


@pytest.fixture
def evaluate(spark):
    def evaluate(column_fn, data_type: str, values) -> list:
        df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
        return [
            row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())
        ]

    return evaluate


@pytest.fixture
def check(evaluate):
    def check(column_fn, data_type: str, expected: dict) -> None:
        assert dict(zip(expected, evaluate(column_fn, data_type, expected))) == expected

    return check


def test_parse_integer_requires_ascii_digits_and_64_bit_range(check):
    valid = {"+5": 5, "-007": -7, str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1}
    invalid = dict.fromkeys(["", "-", "1.0", "1e3", "٣", "1\n", "5L", str(2**63)])
    check(text.parse_integer, "string", valid | invalid)


def test_parse_decimal_requires_digits_on_both_sides_of_decimal_point(check):
    invalid = dict.fromkeys(["NaN", "Infinity", ".5", "5.", "1e3", "4.5f", ""])
    check(
        text.parse_decimal, "string", {"4": 4.0, "-3.25": -3.25, "+0.5": 0.5} | invalid
    )


def test_strip_padding_trims_only_spaces_and_c0_control_characters(check):
    check(
        text.strip_padding,
        "string",
        {"\x00\t a  b\r": "a  b", "\xa0a\x7f": "\xa0a\x7f", " ": ""},
    )


def test_split_drops_only_trailing_empty_fields(check):
    expected = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",,": [],
        " ,": [" "],
        None: None,
    }
    check(lambda value: text.split_on_separators(value, ","), "string", expected)


def test_words_split_on_punctuation_combining_marks_and_symbols(check):
    check(
        text.words,
        "string",
        {"Sci-Fi, 2001!": ["sci", "fi", "2001"], "ЖАР́雾🎞é": ["жар", "雾", "é"]},
    )


def test_name_hash_uses_utf16_code_units(check):
    def reference_hash(name: str) -> int:
        code_units = [
            unit for (unit,) in struct.iter_unpack(">H", name.encode("utf-16-be"))
        ]
        total = sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
        return (total + 2**31) % 2**32 - 2**31

    names = ["", "🎞reel", "é", "\x00a", "a much longer name that wraps around" * 9]
    check(
        text.name_hash,
        "string",
        {"abc": 96354, "Aa": 2112, "BB": 2112} | {n: reference_hash(n) for n in names},
    )


def test_plain_decimal_uses_shortest_round_trip_representation(evaluate):
    def reference_format(number: float) -> str:
        digits = format(Decimal(repr(number)), "f")
        return digits if "." in digits else digits + ".0"

    rng = random.Random(1)
    numbers = [
        4.0,
        3.25,
        0.0,
        -0.0,
        -1.0,
        1e7,
        1e-5,
        2e23,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    numbers += [
        round(rng.uniform(-9, 9), 6) * 10.0 ** rng.randint(-9, 12) for _ in range(300)
    ]
    assert evaluate(text.plain_decimal, "double", numbers) == [
        reference_format(number) for number in numbers
    ]


def test_yearmonth_uses_only_specified_time_zone(check):
    invalid = dict.fromkeys([None, -1, 2**31, 2**63 - 1])
    check(
        dates.yearmonth,
        "bigint",
        {1_454_270_400: 201601, 0: 197001, 2**31 - 1: 203801} | invalid,
    )
    check(
        lambda ts: dates.yearmonth(ts, "Asia/Shanghai"),
        "bigint",
        {1_454_270_400: 201602} | invalid,
    )


def test_release_date_requires_exact_format_and_valid_date(check):
    valid = {"March 4, 2003": date(2003, 3, 4), "FEBRUARY 29, 2020": date(2020, 2, 29)}
    invalid = [
        "February 29, 2021",
        "Mar 4, 2003",
        "March 4, 2003\n",
        "March 4,2003",
        "May 1, 0000",
        "",
        None,
    ]
    check(dates.release_date, "string", valid | dict.fromkeys(invalid))


def test_rounding_removes_float_error_and_keeps_large_scores_distinct(evaluate):
    noisy, clean, large, larger = evaluate(
        scores.rounded, "double", [0.1 + 0.2, 0.3, 1e300, 2e300]
    )
    assert noisy == clean and large < larger < math.inf
