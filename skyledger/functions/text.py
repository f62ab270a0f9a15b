"""Helpers for handling missing values, whitespace and code formats in source text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in a feed file. They are matched exactly, before any trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing(text: Column) -> Column:
    """Return whether the text is null or one of `MISSING_TOKENS`."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes spaces."""
    has_visible_ascii_ends = text.between("!", "~") & F.substring(text, -1, 1).between(
        "!", "~"
    )
    return F.when(has_visible_ascii_ends, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the text fully matches a regular expression, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")
