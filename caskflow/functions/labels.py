"""Business thresholds and the labels they produce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# On-time service level in days, and the on-time rate cuts (percent) of the tiers.
SLA_DAYS = 14
TIER_CUTS = (95.0, 80.0)
# Reliability tier labels, best first.
TIER_1 = "TIER_1_RELIABLE"
TIER_2 = "TIER_2_ACCEPTABLE"
TIER_3 = "TIER_3_AT_RISK"

# Row types of vendor_summary.
MATCHED = "matched_purchase_and_sales"
PURCHASE_ONLY = "purchase_only_no_sales"
SALES_ONLY = "sales_only_no_2024_purchase"

# ABC tiers of cumulative spend share (percent cuts 80 and 95).
ABC_CUTS = (80.0, 95.0)
ABC_A = "A — Critical"
ABC_B = "B — Important"
ABC_C = "C — Tail"

# Margin tiers of the vendor profit ranking (percent cuts 30, 20, 0).
MARGIN_HIGH = "High margin (≥30%)"
MARGIN_HEALTHY = "Healthy margin (20–30%)"
MARGIN_LOW = "Low margin (0–20%)"
MARGIN_NEGATIVE = "Negative margin"

# Sell-through status bands (rate cuts 0.80, 0.90, 0.95).
SELL_CRITICAL = "Critical — <80% sold"
SELL_AT_RISK = "At risk — 80–90% sold"
SELL_MONITOR = "Monitor — 90–95% sold"
SELL_HEALTHY = "Healthy — >95% sold"


def reliability_tier(rate: Column, cuts: tuple[float, float] = TIER_CUTS) -> Column:
    """Tier of an on-time rate in percent; a null rate is the lowest tier."""
    return (F.when(rate >= F.lit(cuts[0]), F.lit(TIER_1))
            .when(rate >= F.lit(cuts[1]), F.lit(TIER_2))
            .otherwise(F.lit(TIER_3)))


def abc_tier(cum_share: Column, cuts: tuple[float, float] = ABC_CUTS) -> Column:
    return (F.when(cum_share <= F.lit(cuts[0]), F.lit(ABC_A))
            .when(cum_share <= F.lit(cuts[1]), F.lit(ABC_B))
            .otherwise(F.lit(ABC_C)))


def margin_tier(margin: Column) -> Column:
    return (F.when(margin >= 30, F.lit(MARGIN_HIGH))
            .when(margin >= 20, F.lit(MARGIN_HEALTHY))
            .when(margin >= 0, F.lit(MARGIN_LOW))
            .otherwise(F.lit(MARGIN_NEGATIVE)))


def sell_through_status(rate: Column) -> Column:
    return (F.when(rate < 0.80, F.lit(SELL_CRITICAL))
            .when(rate < 0.90, F.lit(SELL_AT_RISK))
            .when(rate < 0.95, F.lit(SELL_MONITOR))
            .otherwise(F.lit(SELL_HEALTHY)))
