import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct, timestamp_micros

from tillwise.functions import dates, formatting, measures, money, parsing


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression for each input value of column ``x``."""

    def run(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return run


def test_date_parsing_accepts_only_valid_iso_dates(evaluate):
    valid = {"2024-02-29": dt.date(2024, 2, 29), "  2023-01-01 ": dt.date(2023, 1, 1)}
    invalid = [
        "2023-02-29",
        "2023-05",
        "2023-1-01",
        "0000-01-01",
        "2023-01-01\n",
        "2023",
        "",
        None,
    ]
    actual = evaluate(parsing.as_day("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_quantity_parsing_accepts_only_integers_in_tinyint_range(evaluate):
    texts = ["-128", "+127", " 007 ", "128", "1.0", "1e1", "٣", "\t1", "+", ""]
    assert evaluate(parsing.as_quantity("x"), texts) == [-128, 127, 7] + [None] * 7


def test_amount_parsing_accepts_only_finite_decimals(evaluate):
    valid = {"1.": 1.0, ".5": 0.5, " -2E+3 ": -2000.0, "1e-999": 0.0}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,000",
        "10%",
        ".",
        "1e",
        "NA",
    ]
    actual = evaluate(parsing.as_decimal("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_negative_zero_is_normalized(evaluate):
    zeros = evaluate(parsing.as_decimal("x"), ["-0.0"])
    zeros += evaluate(money.refund_amount("x"), [0.0, -0.0, None], "double")
    assert [math.copysign(1, zero) for zero in zeros] == [1] * 4


def test_calendar_labels_match_standard_library(evaluate):
    days = [dt.date(2023, 12, 25) + dt.timedelta(days=n) for n in range(380)]
    labels = struct(
        dates.month_abbrev("x"),
        dates.day_name("x"),
        dates.day_abbrev("x"),
        dates.is_weekend("x"),
        dates.week_start("x"),
        dates.iso_date("x"),
    )
    assert evaluate(labels, days, "date") == [
        (
            f"{d:%b}",
            f"{d:%A}",
            f"{d:%a}",
            d.weekday() > 4,
            d - dt.timedelta(d.weekday()),
            str(d),
        )
        for d in days
    ]
    assert evaluate(labels, [None], "date") == [(None, None, None, False, None, None)]


def test_month_label_is_null_for_out_of_range_month(evaluate):
    assert evaluate(dates.month_label("x"), [0, 1, 12, 13], "int") == [
        None,
        "Jan",
        "Dec",
        None,
    ]


def test_utc_date_rolls_over_at_utc_midnight(evaluate):
    actual = evaluate(
        dates.utc_date(timestamp_micros("x")), [-1, 0, 86_400_000_000 - 1], "bigint"
    )
    assert actual == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1)]


@pytest.mark.parametrize(("unit", "decimals"), [("K", 0), ("M", 0), ("M", 1), ("B", 2)])
def test_scaled_currency_rounds_exact_value_half_even(evaluate, unit, decimals):
    divisor = formatting.UNITS[unit]
    half_steps = [n * divisor / 10**decimals / 2 for n in [*range(1500), 5_000_001]]
    assert evaluate(
        formatting.format_currency("x", unit, decimals), half_steps, "double"
    ) == [f"Rp {amount / divisor:.{decimals}f}{unit}" for amount in half_steps]


def test_unscaled_labels_use_thousands_separators(evaluate):
    amounts = evaluate(
        formatting.format_currency("x"), [1234566.5, -0.0, None], "double"
    )
    assert amounts == ["Rp 1,234,566", "Rp 0", None]
    assert evaluate(formatting.format_count("x"), [14250, 0], "bigint") == [
        "14,250",
        "0",
    ]


def test_signed_percent_uses_sign_of_unrounded_value(evaluate):
    actual = evaluate(
        formatting.format_percent("x", signed=True),
        [-1.25, -0.01, 0.0, 1234.5, None],
        "double",
    )
    assert actual == ["-1.2%", "-0.0%", "+0.0%", "+1234.5%", None]


def test_format_id_zero_pads_without_truncating(evaluate):
    actual = evaluate(
        formatting.format_id("TXN", "x"), [0, 9999, 10_000, 123_456, None], "bigint"
    )
    assert actual == ["TXN00000", "TXN09999", "TXN10000", "TXN123456", None]


def test_plain_decimal_is_lossless_and_avoids_scientific_notation(evaluate):
    rng = random.Random(1)
    numbers = [-16198000.0, 0.05, 12345678.9, 1e22, 5e-324, 1.7976931348623157e308]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(500)]
    formatted = evaluate(formatting.format_plain_decimal("x"), numbers, "double")
    assert formatted[:3] == ["-16198000.0", "0.05", "12345678.9"]
    assert "E" not in "".join(formatted)
    assert [float(text) for text in formatted] == numbers


def test_seasonal_factor_is_exact_for_short_decimal_values(evaluate):
    actual = evaluate(
        money.seasonal_factor("x"), [2, 3, 4, 6, 8, 9, 10, 12, None], "int"
    )
    assert actual == [0.8, 1.0, 1.2, 1.4, 1.2, 1.0, 0.8, 0.6, None]


def test_net_revenue_rounds_half_even_to_nearest_thousand(evaluate):
    expected_by_order = {
        (349_000, 2, 0.2, 1): 365_000,
        (799_000, 2, 0.0, 4): 1_918_000,
        (8_999_000, 3, 0.0, 7): 36_349_000,
        (1_199_000, 1, 0.2, 10): 767_000,
        (1_350_000, 1, 0.05, 12): 770_000,
        (2500, 1, 0.0, 3): 2000,
        (3500, 1, 0.0, 3): 4000,
        (2500, None, 0.0, 3): None,
    }
    amount = money.net_revenue("x.p", "x.q", "x.d", money.seasonal_factor("x.m"))
    actual = evaluate(
        amount, expected_by_order, "struct<p: bigint, q: tinyint, d: double, m: int>"
    )
    assert actual == list(expected_by_order.values())


def test_rounded_percent_matches_exact_fraction_rounding(evaluate):
    pairs = [(part, 2000) for part in range(200)] + [(1, 3), (10**13 + 1, 2 * 10**16)]
    actual = evaluate(
        measures.rounded_percent("x.a", "x.b"), pairs, "struct<a: bigint, b: bigint>"
    )
    assert actual == [
        float(round(Fraction(100 * part, total), 1)) for part, total in pairs
    ]
