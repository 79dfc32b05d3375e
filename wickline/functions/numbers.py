"""Numeric parsing, validation and arithmetic for dirty string and double columns.

Spark orders NaN above every number and casts ``'12d'`` or ``'inf'`` to a double, so a plain cast or comparison
would accept invalid values.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, all_of, to_column

_MAX_DOUBLE = sys.float_info.max

# For strings limited to these characters, casting to double accepts exactly the valid decimal numbers.
_DECIMAL_CHARACTERS = r"\A[-+.0-9eE\s]++\z"


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Uses a range check to allow Parquet predicate pushdown."""
    return all_of(
        to_column(value).between(-_MAX_DOUBLE, _MAX_DOUBLE) for value in values
    )


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), to_column(value))


def is_finite_at_least(min_value: float, *values: ColumnOrName) -> Column:
    """Check that every value is finite and at least ``min_value``."""
    return all_of(to_column(value).between(min_value, _MAX_DOUBLE) for value in values)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, exponent and padding; null if invalid."""
    text = to_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_CHARACTERS) & (F.abs(number) <= _MAX_DOUBLE), number
    )


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", to_column(value), F.lit(divisor))


def floor_to_multiple(value: ColumnOrName, step: Column | int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    return to_column(value) - F.pmod(to_column(value), F.lit(step))


def ratio_or_zero(numerator: Column, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))
