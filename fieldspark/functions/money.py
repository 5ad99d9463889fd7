"""Tiered payouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout rule: a fixed sum per full hundred approved captures, at most ten
# tiers, 1,200,000 SLL in total.
TIER_STEP = 100
TIER_COUNT = 10
TIER_CAP = 1_200_000
CURRENCY = "SLL"


def payout_tiers(count: Column, step: int = TIER_STEP, tiers: int = TIER_COUNT) -> Column:
    """``min(floor(count / step), tiers)`` with exact integer division."""
    whole = (count.cast("long") - F.pmod(count.cast("long"), F.lit(step))) / F.lit(step)
    return F.least(whole.cast("long"), F.lit(tiers).cast("long")).cast("int")


def tiered_amount(
    count: Column, step: int = TIER_STEP, tiers: int = TIER_COUNT, cap: int = TIER_CAP
) -> Column:
    """Amount as ``decimal(18,2)``: tiers times ``cap / tiers``, no floats."""
    per_tier = cap // tiers
    return (payout_tiers(count, step, tiers).cast("decimal(18,0)") * F.lit(per_tier)).cast(
        "decimal(18,2)"
    )
