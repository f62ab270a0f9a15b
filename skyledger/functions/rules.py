"""Row-level validation rules and violation reporting."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import strip


@dataclass(frozen=True)
class Rule:
    """A validation rule that reports `violation` on `column` when `broken` is true; null counts as a pass."""

    column: str
    violation: str
    broken: Column

    @cached_property
    def finding(self) -> Column:
        """A struct of `column_name`, `violation` and `raw_value` if the rule is violated, else null."""
        violation_struct = F.struct(
            F.lit(self.column).alias("column_name"),
            F.lit(self.violation).alias("violation"),
            F.col(self.column).cast("string").alias("raw_value"),
        )
        return F.when(self.broken, violation_struct)


def required(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(column, "missing", F.col(column).isNull())


def max_length(column: str, limit: int, stripped: bool = False) -> Rule:
    """Require at most `limit` characters in the column, ignoring surrounding whitespace if `stripped`."""
    too_long = F.length(column) > limit
    if stripped:
        too_long &= F.length(strip(F.col(column))) > limit
    return Rule(column, "too_long", too_long)


def fits_integer(column: str) -> Rule:
    """Require the column's value to fit in a signed 32-bit integer."""
    return Rule(column, "out_of_range", ~F.col(column).between(-(2**31), 2**31 - 1))


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Check whether a row passes all rules; never null."""
    return ~reduce(operator.or_, (rule.broken for rule in rules)).eqNullSafe(True)


def violations(rules: Sequence[Rule]) -> Column:
    """Return an array with the `finding` struct of each violated rule."""
    return F.array_compact(F.array(*(rule.finding for rule in rules)))
