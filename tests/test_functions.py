import csv
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from tillhouse.functions.dates import Period
from tillhouse.functions.money import percentage, ratio


def applied(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def round_half_up(value: Fraction) -> Fraction:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return Fraction(hundredths if value >= 0 else -hundredths, 100)


def test_ratios_are_rounded_once_and_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (10**17 - 1, 2 * 10**19),
        (10**17, 2 * 10**19),
        (10**19, 10**2 + 1),
    ]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**6)) for _ in range(200)]
    amounts = [(Decimal(num) / 100, Decimal(denom) / 100) for num, denom in pairs]
    df = spark.createDataFrame(amounts, "top decimal(22,2), bottom decimal(22,2)")
    results = df.select(ratio("top", "bottom"), percentage("top", "bottom")).collect()
    assert [tuple(row) for row in results] == [
        (round_half_up(Fraction(num, denom)), round_half_up(Fraction(100 * num, denom)))
        for num, denom in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = spark.createDataFrame(
        [(1, 0), (1, None), (None, 1)], "top bigint, bottom bigint"
    )
    assert [row[0] for row in df.select(ratio("top", "bottom")).collect()] == [None] * 3


def test_period_bounds_are_inclusive():
    assert Period.before(date(2024, 3, 1), 29) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert Period(date(2023, 1, 1), date(2024, 12, 31)).reaching_back(1).length == 732
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
