"""Platform fees and payout rules for restaurants and couriers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from dishledger.functions.money import PAYOUT_TYPE, apply_rate


@dataclass(frozen=True)
class Tier:
    """Revenue share and minimum pay for couriers with a mean rating of at least `from_rating`."""

    from_rating: float
    revenue_share: Decimal
    floor: Decimal


@dataclass(frozen=True)
class Tariff:
    """Platform fee, tip share and courier pay tiers. Tiers must be in ascending rating order."""

    platform_fee: Decimal
    tip_share: Decimal
    tiers: tuple[Tier, ...]

    def processing_fee(self, revenue: Column) -> Column:
        """Return the platform's share of the revenue."""
        return apply_rate(revenue, self.platform_fee)

    def restaurant_reward(self, revenue: Column, bonus_payments: Column) -> Column:
        """Return revenue net of the platform fee and customer bonus payments; may be negative."""
        return (apply_rate(revenue, 1 - self.platform_fee) - bonus_payments).cast(
            PAYOUT_TYPE
        )

    def tier_number(self, rating: Column) -> Column:
        """Return the 1-based tier for a mean rating. Unrated couriers get the top tier."""
        return self._by_tier(rating, range(1, len(self.tiers) + 1))

    def pay_floor(self, rating: Column) -> Column:
        """Return the minimum pay for the rating's tier."""
        return self._by_tier(rating, [tier.floor for tier in self.tiers]).cast(
            PAYOUT_TYPE
        )

    def courier_pay(self, rating: Column, revenue: Column) -> Column:
        """Return the greater of the tier's revenue share and its minimum pay."""
        revenue_share = self._by_tier(
            rating, [tier.revenue_share for tier in self.tiers]
        )
        return greatest(apply_rate(revenue, revenue_share), self.pay_floor(rating))

    def courier_tips(self, tips: Column) -> Column:
        """Return the courier's share of the tips."""
        return apply_rate(tips, self.tip_share)

    def _by_tier(self, rating: Column, values: Sequence[int | Decimal]) -> Column:
        lower_tier_cases = [
            when(rating < next_tier.from_rating, lit(value))
            for value, next_tier in zip(values, self.tiers[1:])
        ]
        return coalesce(*lower_tier_cases, lit(values[-1]))


# The rates agreed with restaurants and couriers. Minimum pay applies per calendar month.
STANDARD_TARIFF = Tariff(
    platform_fee=Decimal("0.25"),
    tip_share=Decimal("0.95"),
    tiers=(
        Tier(
            from_rating=float("-inf"), revenue_share=Decimal("0.05"), floor=Decimal(100)
        ),
        Tier(from_rating=4.0, revenue_share=Decimal("0.07"), floor=Decimal(150)),
        Tier(from_rating=4.5, revenue_share=Decimal("0.08"), floor=Decimal(175)),
        Tier(from_rating=4.9, revenue_share=Decimal("0.10"), floor=Decimal(200)),
    ),
)
