"""Compare column functions with plain Python results on edge cases."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, NOW, timestamp_at
from wickline.functions import documents, numbers, paths, signals, text, times


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.range(1).select(
            F.explode(
                F.array(*[F.lit(value).cast(data_type) for value in values])
            ).alias("x")
        )
        return df.select(column_fn(F.col("x")).alias("y")).toArrow()["y"].to_pylist()

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return assert_cases


def test_parse_number_accepts_only_finite_decimal_strings(check):
    valid = {
        "12": 12,
        "-.5": -0.5,
        "1.2E+03": 1200,
        " 7 ": 7,
        "\t+3.\n": 3,
        "1e-400": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "1,200",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1e",
        ".",
        "1 2",
        "٣",
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_finite_checks_reject_nan_and_infinity(apply):
    values = [1.0, 0.999, NAN, INF, -INF, None]
    assert apply(lambda x: numbers.is_finite_at_least(1.0, x), values, "double") == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]
    assert apply(numbers.finite, values, "double") == [
        1.0,
        0.999,
        None,
        None,
        None,
        None,
    ]


def test_epoch_seconds_are_truncated_and_bounded(check):
    cases = {
        "1704074400.9": 1704074400,
        "0": 0,
        "9999999999.5": 9999999999,
        "1e10": None,
        "-0.5": None,
        "1e300": None,
    }
    check(times.parse_epoch, cases)


def test_parses_day_first_dates_and_rejects_invalid_dates(check):
    valid = {
        "03/04/2025": datetime(2025, 4, 3, tzinfo=UTC),
        "09-03-2025 02:30": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
    }
    invalid = [
        "2025-02-29",
        "3/4/2025",
        "03-04/2025",
        "2025-01-01 24:00",
        "2025-01-01T00:00:00",
        "2025-01-01\n",
        "0000-01-01",
    ]
    check(times.parse_day_first, valid | dict.fromkeys(invalid))
    check(times.parse_iso, {"2025-01-01 10:00": None, "03/04/2025": None})


def test_formats_timestamps_in_utc_and_ist(check):
    check(
        times.utc_offset_text,
        {
            1704067200: "2024-01-01 00:00:00+00:00",
            1741487400: "2025-03-09 02:30:00+00:00",
        },
        "long",
    )
    check(times.ist_offset_text, {1704067200: "2024-01-01 05:30:00+05:30"}, "long")
    check(
        lambda x: times.utc_date(x).cast("string"),
        {-1: "1969-12-31", 86399: "1970-01-01"},
        "long",
    )


def test_relative_age_rounds_down(check):
    ages = {
        5: "Just now",
        -59.9: "Just now",
        -60: "1m ago",
        -3599: "59m ago",
        -3600: "1h ago",
        -172799: "1d ago",
    }
    check(
        lambda x: times.relative_age(x, NOW),
        {timestamp_at(offset): age for offset, age in ages.items()},
        "timestamp",
    )


def test_formats_prices_from_exact_binary_value(check):
    rng = random.Random(1)
    prices = [
        0.0,
        0.004,
        0.005,
        0.125,
        0.375,
        2.675,
        12.0,
        999.995,
        1234567.5,
        999999999999.994,
    ]
    prices += [
        round(rng.uniform(0, 10 ** rng.randint(0, 9)), 2) + 0.005 for _ in range(60)
    ]
    check(
        text.price_text,
        {price: f"{price:,.2f}".removesuffix("0") for price in prices},
        "double",
    )


def test_formats_quantities_without_exponent_or_trailing_zeros(check):
    check(
        text.quantity_text,
        {
            2.5: "2.5",
            1e2: "100",
            1.2e-7: "0.00000012",
            1e-10: "0",
            0.123456789: "0.12345679",
        },
        "double",
    )


def test_text_helpers(check):
    check(text.trim_space, {"\t\x0b a b\r\n\f": "a b", " a": " a"})
    check(text.capitalized, {"éTHER two": "Éther two", "": ""})
    check(
        lambda x: text.before_suffix(x, "-INR"),
        {"A-INR-INR": "A-INR", "-INR": "", "A-inr": None},
    )


def test_path_helpers(check):
    check(paths.folder_name, {"a/b/c.csv": "a/b", "c.csv": "", "/c.csv": ""})
    check(
        paths.file_stem,
        {"raw/alpha_cash_inr_daily.csv": "alpha_cash", "x_inr_DAILY.csv": "x_DAILY"},
    )
    check(
        paths.file_label,
        {"raw/alpha_cash_inr_daily.csv": "Alpha", "NOTES.csv": "Notes.csv"},
    )
    check(
        paths.file_model_name,
        {"raw/alpha_inr_Daily.csv": "ALPHA_INR", "daily_x.csv": "DAILY_X"},
    )
    check(paths.megabytes, {65536: 0.062, 196608: 0.188, 5 << 32: 20480.0}, "long")


def test_formats_large_quantities_from_exact_value(check):
    rng = random.Random(0)
    values = [
        123456789012.1,
        2.0**26 - 2.0**-27,
        2.0**26 + 2.0**-9,
        2.0**53,
        2.0**63,
        1e23,
        1.7976931348623157e308,
    ]
    values += [10 ** rng.uniform(-9, 25) for _ in range(200)]
    check(
        text.quantity_text,
        {value: f"{value:.8f}".rstrip("0").rstrip(".") for value in values},
        "double",
    )


def test_parses_iso_timestamps_with_optional_utc_offset(check):
    equivalent = ["2026-01-01", "2026-01-01T00:00", "2026-01-01T00:00:00.000Z"]
    equivalent += ["2026-01-01 05:30+05:30", "2025-12-31T23:00:00-01"]
    invalid = ["2026-02-30T00:00:00", "2026-01-01T00:00 CET", "today", None]
    check(
        lambda x: F.unix_seconds(times.parse_zoned_iso(x)),
        dict.fromkeys(equivalent, NOW) | dict.fromkeys(invalid),
    )


def test_extracts_fields_only_from_well_formed_json(check):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},2',
        '{"a": 1}]',
        "{'a': 1}",
        "",
        None,
    ]
    malformed.append('{"a": 1},"end"] junk')
    missing_field = ['{"A": 1}', '{"a": null}', "[1]", '"a"']
    valid = {
        '{"a": 1.5}': "1.5",
        ' {"a": "x"}\n': "x",
        '{"a": 2, "b": {}, "b": {}}': "2",
    }
    check(
        lambda x: documents.extract_text(documents.parse_json_document(x), "$.a"),
        valid | dict.fromkeys(malformed + missing_field),
    )


def test_confidence_rounds_half_even_within_bounds(apply):
    assert apply(
        signals.confidence, [0.0, 0.5, 1.5, 10.0, 15.1, INF, NAN], "double"
    ) == [95, 94, 90, 65, 50, 50, 50]


def test_trend_is_neutral_unless_change_exceeds_two_percent(check):
    cases = {
        102.0: "neutral",
        102.01: "bullish",
        98.0: "neutral",
        97.99: "bearish",
        None: None,
    }
    check(lambda x: signals.trend(signals.change_pct(F.lit(100.0), x)), cases, "double")
