"""Text cleaning and number formatting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, to_column


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(to_column(text), F.lit(string.whitespace))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.when(to_column(text) != "", to_column(text))


def add_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Append ``suffix`` to the text."""
    return F.concat(to_column(text), F.lit(suffix))


def before_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Strip a trailing ``suffix``; return null if the text does not end with it."""
    text = to_column(text)
    return F.when(text.endswith(suffix), F.left(text, F.length(text) - len(suffix)))


def capitalized(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    text = to_column(text)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def price_text(price: ColumnOrName) -> Column:
    """Format a price for display with thousands separators and two decimals, dropping the second if it is zero."""
    return F.call_function("format_number", to_column(price), F.lit("#,##0.0#"))


def quantity_text(quantity: ColumnOrName) -> Column:
    """Format a positive double's exact value for the exchange: at most eight decimals, no exponent or trailing zeros.

    Java prints only enough digits to uniquely identify a double. Above about 10 ** 7 these end before the eighth
    decimal, so the integer and fractional parts of larger values are formatted separately.
    """

    def format_rounded(number: Column) -> Column:
        return F.call_function("format_number", number, F.lit("0.########"))

    value = to_column(quantity)
    joined_parts = F.concat(
        value.cast("long").cast("string"), F.substring(format_rounded(value % 1), 2, 9)
    )
    return (
        F.when(value < 2.0**26, format_rounded(value))
        .when(value < 2.0**63, joined_parts)
        .otherwise(_format_large_double(value))
    )


def _format_large_double(value: Column) -> Column:
    """Format a double beyond the int64 range exactly, by repeatedly doubling its significand in 18-digit limbs."""
    base, num_limbs = 10**18, 18
    exponent = (F.floor(F.log2(value)) - 55).cast("int")
    significand = (value / F.pow(2.0, exponent)).cast("long")
    initial_limbs = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), num_limbs - 1), significand
    )

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, i: Column) -> Column:
            return limb * 2 % base + F.when(
                F.get(limbs, i + 1) * 2 >= base, 1
            ).otherwise(0)

        return F.transform(limbs, double_with_carry)

    result = F.aggregate(
        F.array_repeat(F.lit(0), exponent), initial_limbs, double_limbs
    )
    return F.ltrim(
        F.array_join(
            F.transform(result, lambda limb: F.lpad(limb.cast("string"), 18, "0")), ""
        ),
        F.lit("0"),
    )
