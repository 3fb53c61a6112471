"""Tests for processing fees, restaurant rewards and courier pay tiers."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql.functions import col, lit

from dishledger.functions.tariff import STANDARD_TARIFF

# Expected courier pay by average rating, for revenues of 1,000, 10,000 and null.
EXPECTED_PAY_BY_RATING = {
    -1.0: (100, 500, 100),
    3.99: (100, 500, 100),
    4.0: (150, 700, 150),
    4.49: (150, 700, 150),
    4.5: (175, 800, 175),
    4.89: (175, 800, 175),
    49 / 10: (200, 1000, 200),
    5.0: (200, 1000, 200),
    None: (200, 1000, 200),
}


def test_courier_pay_at_tier_boundaries(spark):
    ratings_df = spark.createDataFrame(
        [(rating,) for rating in EXPECTED_PAY_BY_RATING], "rating double"
    )
    pay_cols = [
        STANDARD_TARIFF.courier_pay(col("rating"), lit(revenue))
        for revenue in (1000, 10000, None)
    ]
    assert {
        row[0]: row[1:] for row in ratings_df.select("rating", *pay_cols).collect()
    } == EXPECTED_PAY_BY_RATING


def test_restaurant_amounts_are_exact_and_may_be_negative(spark):
    revenue = lit(Decimal("99999999999999999999.99"))
    bonuses = lit(Decimal("0.01"))
    actual_df = spark.range(1).select(
        STANDARD_TARIFF.processing_fee(revenue),
        STANDARD_TARIFF.restaurant_reward(revenue, bonuses),
        STANDARD_TARIFF.restaurant_reward(bonuses, bonuses),
        replace(STANDARD_TARIFF, platform_fee=Decimal("0.3")).restaurant_reward(
            lit(10), bonuses
        ),
    )
    expected_amounts = [
        "24999999999999999999.9975",
        "74999999999999999999.9825",
        "-0.0025",
        "6.99",
    ]
    assert list(actual_df.first()) == list(map(Decimal, expected_amounts))
