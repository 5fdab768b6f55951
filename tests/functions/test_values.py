"""Test the strict parsers against Python reference implementations, with ANSI mode on and off."""

import math
import random
from itertools import product

import pytest

from tests.by_hand import as_amount, as_number, as_packed_date, as_whole, folded
from tests.made_up import FEB, EDGE_CASE_CELLS, JAN, make_df
from tieout.functions.text import fold
from tieout.functions.values import (
    date_text,
    double_amount,
    double_text,
    number,
    packed_date,
    text_amount,
    truncated_int,
    whole_number,
)

TEXT, VALUE = "text string", "value double"


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def apply_to_values(spark, function, schema, values):
    df = make_df(spark, schema, *((value,) for value in values))
    return [row[0] for row in df.select(function(df[0])).collect()]


def generate_numeric_strings():
    rng = random.Random(1)
    fuzzed = ("".join(rng.choices("0123456789.-+eE ", k=n % 7)) for n in range(3000))
    edge_cases = [
        "9" * 27,
        "9" * 27 + ".995",
        "9" * 28,
        "1e-400",
        "12.345",
        "-12.345",
        "-0.004",
    ]
    return [
        None,
        *EDGE_CASE_CELLS,
        *edge_cases,
        str(2**63),
        str(-(2**63)),
        "0" * 60 + "1.5",
        *fuzzed,
    ]


@pytest.mark.parametrize(
    ("function", "plain"),
    [(number, as_number), (whole_number, as_whole), (text_amount, as_amount)],
)
def test_numeric_parsing_matches_python_reference(spark, function, plain):
    texts = generate_numeric_strings()
    results = apply_to_values(spark, function, TEXT, texts)
    assert dict(zip(texts, results)) == {text: plain(text) for text in texts}


def test_double_amount_rounds_shortest_decimal_representation(spark):
    values = [
        None,
        2.675,
        -2.675,
        1.005,
        0.1 + 0.2,
        2e23,
        1e23,
        1e27,
        math.nan,
        math.inf,
        5e-324,
    ]
    assert apply_to_values(spark, double_amount, VALUE, values) == list(
        map(as_amount, values)
    )


def test_date_text_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2024-01-31 00:00:00",
        "2023-02-29",
        "2024-1-31",
        "31/01/2024",
        "2024",
    ]
    texts += [
        " 2024-01-31",
        "2024-01-31T10:00",
        "2024-01-31 soon",
        "0000-01-01",
        "",
        None,
    ]
    assert apply_to_values(spark, date_text, TEXT, texts) == [FEB, JAN, *[None] * 10]


def test_packed_date_matches_reference_for_every_day_and_month(spark):
    date_parts = product(range(34), range(15), (0, 1900, 2023, 2024))
    values = [day * 1e6 + month * 1e4 + year + 0.9 for day, month, year in date_parts]
    values += [-1022024.0, 101022024.0, 1e300]
    assert apply_to_values(spark, packed_date, VALUE, values) == list(
        map(as_packed_date, values)
    )


def test_truncated_int_rounds_toward_zero_and_returns_null_on_overflow(spark):
    values = [
        2.9,
        -2.9,
        2147483647.9,
        2147483648.0,
        -2147483648.9,
        -2147483649.0,
        math.nan,
    ]
    expected = [2, -2, 2**31 - 1, None, -(2**31), None, None]
    assert apply_to_values(spark, truncated_int, VALUE, values) == expected


def test_double_text_uses_shortest_representation(spark):
    texts = ["12.0", "0.001", "9999999.0", "1.0E7", "5.0E-4", "2.0E23", "-1.2345E300"]
    assert apply_to_values(spark, double_text, VALUE, [*map(float, texts), None]) == [
        *texts,
        None,
    ]


def test_fold_normalizes_case_accents_and_whitespace(spark):
    texts = ["  CRÉDITO\t\n Rural ", "Crédito rural", "Ñandú x", ""]
    assert apply_to_values(spark, fold, TEXT, [*texts, None]) == [
        *map(folded, texts),
        None,
    ]
