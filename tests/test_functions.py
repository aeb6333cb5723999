"""Test column expressions against exact arithmetic and Python's standard library parsers."""

import csv
import hashlib
import io
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, struct, transform

from spendloom.functions import csv_text, dates, numbers
from spendloom.functions.keys import NULL_KEY_PART, surrogate_key
from spendloom.models.calendar import build_date_dimension
from spendloom.operators.frames import create_small_dataframe
from tests.inputs import EDGE_CASE_DATES, EDGE_CASE_DOLLARS


def evaluate(spark, expression, schema: str, rows: list) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def exact_ratio(numerator, denominator, scale: int):
    if denominator is None or denominator <= 0:
        return 0
    if numerator is None:
        return None
    with localcontext(prec=80):
        quotient = (Decimal(numerator) / denominator).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP
        )
    return quotient if abs(quotient) < 10 ** (10 - scale) else None


def test_rounded_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10 ** rng.randint(1, 12))}5e-3") for _ in range(5000)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    amounts = [
        *ties,
        *near_ties,
        *(-amount for amount in ties + near_ties),
        *EDGE_CASE_DOLLARS,
    ]

    def compute_expected_cents(amount):
        if amount is None or not math.isfinite(amount):
            return None
        cents = int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))
        return cents if abs(cents) < 10**12 else None

    rounded = evaluate(spark, numbers.rounded_cents(col("x")), "x double", amounts)
    assert rounded == list(map(compute_expected_cents, amounts))


@pytest.mark.parametrize("wide, bits", [(False, 31), (True, 63)])
def test_ratios_match_exact_quotients_without_double_rounding(spark, wide, bits):
    rng = random.Random(bits)
    edge_cases = [
        None,
        0,
        1,
        -1,
        8,
        128,
        200,
        2_000_000,
        2**bits - 1,
        -(2**bits),
        10**8,
        10**8 - 1,
    ]
    pairs = [
        (numerator, denominator)
        for numerator in edge_cases
        for denominator in edge_cases
    ]
    for _ in range(5000):
        numerator, denominator = (
            rng.getrandbits(rng.randint(1, bits)) for _ in range(2)
        )
        pairs += [(numerator, denominator), (-numerator, denominator)]
    numerator, denominator = col("top"), col("bottom")
    ratios = struct(
        numbers.rounded_cpc(numerator, denominator, wide),
        numbers.rounded_ctr(numerator, denominator, wide),
    )
    assert evaluate(spark, ratios, "top bigint, bottom bigint", pairs) == [
        (exact_ratio(n, d and d * 100, 4), exact_ratio(n, d, 6)) for n, d in pairs
    ]


def test_parse_day_accepts_only_valid_yyyy_mm_dd_dates(spark):
    def parse_expected_date(text):
        try:
            day = date.fromisoformat(text)
        except (TypeError, ValueError):
            return None
        return day if day.isoformat() == text else None

    texts = [
        *EDGE_CASE_DATES,
        "20240105",
        "+024-01-05",
        "2024-01-5 ",
        "2024-13-01",
        "2024-00-10",
    ]
    parsed = evaluate(spark, dates.parse_day(col("x")), "x string", texts)
    assert parsed == list(map(parse_expected_date, texts))


def test_parse_timestamp_accepts_only_valid_utc_timestamps(spark):
    texts = [
        "2025-03-09T02:30:59Z",
        "2025-03-09T02:30:60Z",
        "2025-03-09 02:30:00",
        "2025-03-09T",
    ]
    parsed = evaluate(spark, dates.parse_timestamp(col("x")), "x string", texts)
    assert parsed == [datetime(2025, 3, 9, 2, 30, 59), None, None, None]


def test_csv_fields_round_trip(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a,"\\ é\U0001f680', k=rng.randrange(5)))
            for _ in range(field_count)
        ]
        for field_count in rng.choices(range(2, 8), k=2000)
    ]
    records += [['x"' * 200_000, ""], ['"'] * 50_000]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    fields = transform(csv_text.split_fields(col("x")), csv_text.unquote)
    assert (
        evaluate(spark, fields, "x string", buffer.getvalue().splitlines()) == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a"b,c', '"a"b,c', '"a,c', ' "a",c', '"a" ,c', 'a,"""']
    assert (
        evaluate(spark, csv_text.split_fields(col("x")), "x string", lines)
        == [None] * 6
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    rows = [("é", date(2024, 1, 5)), ("", None), (None, None)]
    hash_inputs = [
        "é-2024-01-05",
        f"-{NULL_KEY_PART}",
        f"{NULL_KEY_PART}-{NULL_KEY_PART}",
    ]
    keys = evaluate(spark, surrogate_key("id", "day"), "id string, day date", rows)
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


def test_date_dimension_has_expected_range_and_attributes(spark):
    rows = build_date_dimension(spark).collect()
    assert (len(rows), rows[0][0], rows[-1][0]) == (
        1095,
        date(2024, 1, 1),
        date(2026, 12, 30),
    )
    for date_key, day, *attributes in rows:
        quarter = (day.month + 2) // 3
        weekday = day.isoweekday()
        week = day.isocalendar().week
        assert date_key == day
        assert attributes == [
            day.year,
            quarter,
            day.month,
            week,
            weekday % 7,
            weekday > 5,
        ]
