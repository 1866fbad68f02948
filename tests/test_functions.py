"""Tests comparing the shared SQL expressions with their plain Python equivalents."""

import math
import random
from datetime import datetime
from decimal import Decimal

import pytest

from hailmill.functions import measure, text
from hailmill.functions.clock import month_index, month_label, epoch_seconds
from hailmill.functions.numbers import exact_sum, round_two_places, to_exact_bigint
from tests.made_up import NAN, at, make_df


def evaluate(spark, expression, values, dtype="double"):
    df = make_df(spark, [{"x": value} for value in values], {"x": dtype})
    return [row[0] for row in df.selectExpr(expression).collect()]


def compute_exact_sum(spark, values, num_partitions=1):
    df = make_df(spark, [{"x": value} for value in values], {"x": "double"})
    return measure(df.repartition(num_partitions), total=exact_sum("x")).total


def test_rounding_matches_python_at_and_near_ties(spark):
    ties = [n / 1000 for n in range(-2995, 9000, 10)] + [n / 8 for n in range(40)]
    values = [
        *ties,
        *(math.nextafter(tie, direction) for tie in ties for direction in (-1e9, 1e9)),
    ]
    values += [1e15 + 0.125, 1e300, math.inf]
    assert evaluate(spark, round_two_places("x"), values) == [
        round(value, 2) for value in values
    ]
    assert evaluate(spark, round_two_places("x"), [2.675, 0.125, 1.005, None]) == [
        2.67,
        0.12,
        1.0,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(0)
    values = [rng.randrange(-5000, 100_000) / 100 for _ in range(5000)]
    assert compute_exact_sum(spark, values, partitions) == float(
        sum(Decimal(str(x)) for x in values)
    )


def test_exact_sum_handles_extreme_and_null_values(spark):
    assert compute_exact_sum(spark, [1e-9, 2e-9, None]) == pytest.approx(
        3e-9, rel=1e-12
    )
    assert compute_exact_sum(spark, [1e300, 1e300, 0.01]) == 2e300
    assert compute_exact_sum(spark, [math.inf, 1.0]) == math.inf
    assert compute_exact_sum(spark, [None]) is None


def test_exact_sum_avoids_overflow_and_precision_loss_for_large_amounts(spark):
    assert compute_exact_sum(spark, [9e10] * 11_000) == 9.9e14
    assert (
        compute_exact_sum(spark, [500_000_000_000.01, 0.02, -500_000_000_000.0]) == 0.03
    )


def test_epoch_seconds_floors_fractions_before_and_after_epoch(spark):
    iso_strings = [
        "1969-12-31 23:59:58.5",
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00.5",
    ]
    timestamps = [at(value) for value in (*iso_strings, "2024-03-10 02:30:00.999999")]
    expected = [
        (ts.replace(microsecond=0) - datetime(1970, 1, 1)).total_seconds()
        for ts in timestamps
    ]
    assert evaluate(spark, epoch_seconds("x"), timestamps, "timestamp_ntz") == expected


def test_to_exact_bigint_returns_null_unless_cast_is_lossless(spark):
    values = [7.0, -0.0, -(2.0**63), 7.5, NAN, math.inf, 2.0**63, None]
    assert (
        evaluate(spark, to_exact_bigint("x"), values) == [7, 0, -(2**63)] + [None] * 5
    )


def test_month_labels(spark):
    label_expr = month_label(month_index("2024", "x"))
    assert evaluate(spark, label_expr, [1, 12, None], "int") == [
        "2024-01",
        "2024-12",
        None,
    ]


@pytest.mark.parametrize(
    ("expression", "python_format"),
    [
        (text.format_dollars("x", commas=True), "${:,.2f}"),
        (text.format_dollars("x"), "${:.2f}"),
        (text.miles("x"), "{:.2f} mi"),
        (text.minutes("x"), "{:.1f} min"),
        (text.format_percentage("x"), "{:.1f}%"),
    ],
)
def test_number_formatting_matches_python(spark, expression, python_format):
    values = [0.0, -0.5, 0.05, 18.25, 18.35, 18.45, 1234.5, 98765432.1]
    assert evaluate(spark, expression, values) == [
        python_format.format(x) for x in values
    ]


def test_normalise_code_uppercases_and_trims_only_spaces(spark):
    codes = [" lx1 ", "\tlx1", "código", "  ", "", None]
    expected = ["LX1", "\tLX1", "CÓDIGO", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert evaluate(spark, text.normalise_code("x"), codes, "string") == expected


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    raw_text = "it's a `back\\slash`"
    row = (
        spark.range(1)
        .selectExpr(f"{text.literal(raw_text)} AS {text.quoted(raw_text)}")
        .first()
    )
    assert row.asDict() == {raw_text: raw_text}
