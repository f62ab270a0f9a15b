"""Tests for parsing strings into typed values. All malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions import numbers, temporal, text
from skyledger.functions.geo import great_circle_km
from skyledger.operators.frames import from_records
from tests.support import at, settings

TEXT = "text"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(request, spark):
    """Yield a function that evaluates an expression on strings and maps each input to its result."""

    def evaluate(inputs, expression):
        df = from_records(spark, [{TEXT: value} for value in inputs], "text string")
        return dict(df.select(TEXT, expression(F.col(TEXT))).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def _generate_numeric_strings():
    rng = Random(1)

    def generate_digits():
        runs = [
            rng.choice("0001459999") * rng.choice([0, 1, 1, 2, 3, 20, 45])
            for _ in range(3)
        ]
        return "".join(runs)

    def generate_number():
        exponent = rng.choice(
            ["", "", f"e{rng.randint(-50, 50)}", f"E+0{rng.randrange(9)}"]
        )
        int_part = rng.choice(
            [generate_digits(), "", "999", "2147483647", "2147483648"]
        )
        return (
            rng.choice(["", " ", "-", " +"])
            + int_part
            + rng.choice(["", ".", "."])
            + generate_digits()
            + exponent
        )

    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1,5",
        "5\n",
        "\t5",
        "٣",
        "--1",
        "1 2",
    ]
    return [generate_number() for _ in range(4000)] + invalid


def test_numeric_parsing_matches_python_decimal(read):
    decimal_type = DecimalType(5, 2)
    exact_context = Context(prec=1000)
    results = read(
        _generate_numeric_strings(),
        lambda col: F.struct(
            numbers.parse_whole(col),
            numbers.overflows_whole(col),
            numbers.parse_decimal(col, decimal_type),
            numbers.overflows_decimal(col, decimal_type),
            F.when(numbers.is_number(col), numbers.exceeds_places(col, 0)),
            F.when(numbers.is_number(col), numbers.exceeds_places(col, 2)),
        ),
    )
    for raw_value, result in results.items():
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", raw_value, re.ASCII
        ):
            assert tuple(result) == (None, False, None, False, None, None), raw_value
            continue
        value = Decimal(raw_value)
        truncated = value.quantize(Decimal(1), ROUND_DOWN, exact_context)
        rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP, exact_context)
        fits_int = -(2**31) <= truncated < 2**31
        fits_decimal = -1000 < rounded < 1000
        assert tuple(result) == (
            truncated if fits_int else None,
            not fits_int,
            rounded if fits_decimal else None,
            not fits_decimal,
            truncated != value,
            rounded != value,
        ), raw_value


def test_extreme_exponents_do_not_hang_or_fail(read):
    cases = {
        "0e999": 0,
        "1e-999999999": 0,
        "-1e-99999999999": 0,
        "1e999999999": None,
        "1e99999999999": None,
    }
    assert (
        read(cases, lambda col: numbers.parse_decimal(col, DecimalType(6, 2))) == cases
    )
    assert read(cases, numbers.parse_whole) == cases


def test_parse_date(read):
    leap_day = dict.fromkeys(
        ["2024-02-29", " 2024/2/29 ", "2/29/2024", "02/29/2024"], date(2024, 2, 29)
    )
    boundaries = {"1678-1-1": date(1678, 1, 1), "12/31/2261": date(2261, 12, 31)}
    invalid = [
        "2023-02-29",
        "29/2/2024",
        "2024-2/29",
        "1677-12-31",
        "2262-1-1",
        "2024-02-29T00",
        "2024",
    ]
    cases = leap_day | boundaries | dict.fromkeys(invalid)
    assert read(cases, temporal.parse_date) == cases


def test_wall_clock_time_is_preserved_during_dst_transition(read):
    valid_times = {
        "2:30": "02:30",
        " 02:30:59 ": "02:30:59",
        "12:00 am": "00:00",
        "12:05:01 pM": "12:05:01",
    }
    valid_times |= {"9:15 PM": "21:15", "NA": "00:00", None: "00:00"}
    cases = {
        raw_value: at(f"2024-03-10 {time}") for raw_value, time in valid_times.items()
    }
    cases |= dict.fromkeys(["24:00", "0:30 AM", "7:5", "9:15PM", "12:60", " NA"])
    assert (
        read(
            cases,
            lambda col: temporal.combine_date_time(
                F.lit("2024-03-10").cast("date"), col
            ),
        )
        == cases
    )


def test_minutes_truncate_toward_zero(read):
    cases = {"01:59:20": 0, "01:57:30": -1, "02:30:59": 31, "03:00:00": 61}
    start = temporal.timestamp_ntz_literal("2024-03-10 01:59:00")

    def minutes_since_start(time):
        return temporal.minutes_between(
            start, F.concat(F.lit("2024-03-10 "), time).cast("timestamp_ntz")
        )

    assert read(cases, minutes_since_start) == cases


def test_parse_flag(read):
    cases = dict.fromkeys(
        [None, "", "nan", "0", " -0.0 ", ".0e5", "F", "false", " No "], False
    )
    cases |= dict.fromkeys(["1", "0.1", "1e-999", "yes", "X", " ", " NA", "none"], True)
    assert read(cases, numbers.parse_flag) == cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(read):
    cases = {"\t a b\xa0\n": "a b", "\u3000é\u2003": "é", "~x": "~x", "  ": ""}
    cases |= {"\u200bx": "\u200bx", None: None}
    assert read(cases, text.strip) == cases


def test_quotients_round_half_away_from_zero(read):
    cases = {
        "2300": Decimal("14.38"),
        "-2300": Decimal("-14.38"),
        "2299": Decimal("14.37"),
    }
    assert (
        read(
            cases, lambda col: numbers.rounded_quotient(col.cast("bigint"), F.lit(160))
        )
        == cases
    )


def test_great_circle_distance(read):
    zero = F.lit(0.0)
    distances = read(
        ["0", "90", "180", None],
        lambda col: great_circle_km(zero, zero, zero, col.cast("double")),
    )
    assert distances == pytest.approx(
        {"0": 0, "90": 10007.543, "180": 20015.087, None: None}
    )
