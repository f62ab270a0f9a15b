"""Parse numbers and boolean flags from strings using their exact decimal value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.text import matches_pattern, is_missing

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)"
_NUMBER = f"{_MANTISSA}{_EXPONENT}?"
_ZERO = rf"[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}?"
_FALSE_LITERALS = r"(?i:f|false|n|no)"

# Numbers that Spark's decimal cast parses correctly. Excludes two cases, both of which round
# to zero: Spark treats 0e99 as an overflow, and would expand every digit of 1e-999999999.
_CASTABLE = rf"{_MANTISSA}|(?=[+\-0.]*+[1-9]){_MANTISSA}(?![eE]-0*+\d{{6}}){_EXPONENT}"

# Captures everything before the 14th or 15th significant digit of a number.
_LEADING_DIGITS_PATTERN = r"^([ +\-0.]*+[\d.]{14}\.?)\d"


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number, with an optional sign and exponent."""
    return matches_pattern(text, _NUMBER)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero; null if it is malformed or overflows the type."""
    castable_text = F.when(matches_pattern(text, _CASTABLE), text).when(
        is_number(text), "0"
    )
    return castable_text.try_cast(decimal_type)


def overflows_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Check whether `text` is a number that overflows `decimal_type` after rounding."""
    may_overflow = _may_overflow(text, decimal_type.precision - decimal_type.scale)
    return may_overflow & text.try_cast(decimal_type).isNull()


def parse_whole(text: Column) -> Column:
    """Parse an integer, truncating toward zero; null if it is malformed or overflows 32 bits."""
    return F.when(is_number(text), _truncate(text))


def overflows_whole(text: Column) -> Column:
    """Check whether `text` is a number that overflows a signed 32-bit integer after truncation."""
    return _may_overflow(text, len(str(2**31))) & _truncate(text).isNull()


def exceeds_places(number: Column, max_scale: int) -> Column:
    """Check whether a valid number needs over `max_scale` decimal places: `3.500` needs 1, `1.2e1` none."""
    digit_count = F.length(F.rtrim(_digits(number), F.lit("0")))
    scientific_exceeds = (digit_count > 0) & (
        digit_count - _point_position(number) > max_scale
    )
    plain_exceeds = number.rlike(rf"\.\d{{{max_scale}}}0*+[1-9]")
    return F.when(
        number.contains("e") | number.contains("E"), scientific_exceeds
    ).otherwise(plain_exceeds)


def parse_flag(text: Column) -> Column:
    """Parse a boolean: false for a missing value, zero or f/false/n/no (case-insensitive), else true."""
    return ~(is_missing(text) | matches_pattern(text, f"{_ZERO}|{_FALSE_LITERALS}"))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero to two decimal places.

    Uses decimal arithmetic to avoid floating-point error: with doubles, 2300 / 160 can round to 14.37.
    """
    return F.round(dividend.cast("decimal(19,0)") / divisor.cast("decimal(18,0)"), 2)


def _may_overflow(text: Column, min_length: int) -> Column:
    """Cheaply pre-check for a number with an exponent or an integer part of at least `min_length` bytes."""
    is_long = F.octet_length(F.substring_index(text, ".", 1)) >= min_length
    return (is_long | text.contains("e") | text.contains("E")) & matches_pattern(
        text, _CASTABLE
    )


def _truncate(number: Column) -> Column:
    # Zeroing one low-order digit preserves the integer part and stops 15.999... rounding to 16 as a double.
    adjusted = F.when(
        F.octet_length(number) > 14,
        F.regexp_replace(number, _LEADING_DIGITS_PATTERN, "$10"),
    )
    return adjusted.otherwise(number).cast("double").try_cast("int")


def _digits(number: Column) -> Column:
    """Extract the digits of a valid number, dropping the sign, decimal point and exponent."""
    return F.regexp_replace(number, r"[eE].*|\D", "")


def _point_position(number: Column) -> Column:
    """Return the position of the decimal point within `_digits` after applying the exponent."""
    integer_length = F.length(F.regexp_extract(number, r"^[ +-]*(\d*)", 1))
    exponent = F.regexp_replace(number, r"^[^eE]*[eE]?([+-]?)", "$10")
    return integer_length + exponent.cast("double")
