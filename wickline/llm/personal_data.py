"""Detect PII spans in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.arrays import total
from wickline.llm.spans import find_spans, empty_spans

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers, and anchoring to the start of a run or the end of the previous match, do not change what
# matches. They keep the search linear and avoid stack overflows on very long runs of matching characters.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def personal_data(text: Column) -> Column:
    """Return the PII spans of all four kinds, ordered by kind and then start. Spans of different kinds may overlap.

    IP octets must be at most 255, cards must have 16 to 19 digits and a valid check digit, and phone numbers must have
    8 to 15 digits. A match that fails validation is dropped entirely and is not rescanned for a shorter match.
    """
    emails = F.when(text.contains("@"), find_spans(text, "email", _EMAIL)).otherwise(
        empty_spans()
    )
    numeric_spans = F.concat(
        F.filter(
            find_spans(text, "ip", _IP), lambda span: _is_ipv4_address(span.value)
        ),
        F.filter(
            find_spans(text, "card", _CARD),
            lambda span: _is_card_number(_extract_digits(span.value)),
        ),
        F.filter(
            find_spans(text, "phone", _PHONE),
            lambda span: F.length(_extract_digits(span.value)).between(8, 15),
        ),
    )
    return F.concat(
        emails, F.when(text.rlike("[0-9]"), numeric_spans).otherwise(empty_spans())
    )


def canonical_value(span: Column) -> Column:
    """Normalise a span to ``kind:value``: digits only for card and phone numbers, lower case otherwise."""
    value = F.when(
        span.kind.isin("card", "phone"), _extract_digits(span.value)
    ).otherwise(F.lower(span.value))
    return F.concat_ws(":", span.kind, value)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(digits: Column) -> Column:
    """Check for 16 to 19 digits and a valid Luhn checksum."""

    def luhn_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(F.transform(F.reverse(F.split(digits, "")), luhn_digit))
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)
