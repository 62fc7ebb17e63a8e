"""Purchase spend concentration: top vendors, ABC tiers and the top-n headline share.

All three reduce lines to vendors before anything else; vendors are a fixed population,
so the whole-table windows that follow run over one row per vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import labels
from caskflow.functions.numeric import MONEY, percent_of, round_half_away, round_money
from caskflow.functions.scalars import scalar

V, N = "VendorNumber", "VendorName"


def _priced(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("PurchasePrice") > 0)


def vendor_spend(purchases: DataFrame) -> DataFrame:
    """Per vendor (null number is one vendor): spend as the sum of its per-name totals, each
    rounded to cents, and the name with the highest total (ties to the smaller name).

    The top name is a minimum over a struct that spells this order, so name and spend come
    from the same sums and the lines are read once. ``RawSpend`` is the spend without rounding.
    """
    by_name = _priced(purchases).groupBy(V, N).agg(F.sum("Dollars").alias("_raw"))
    total = round_money("_raw")
    order = F.struct(total.isNull().alias("none"), (-total).alias("less"), F.col(N).alias("name"))
    return by_name.groupBy(V).agg(
        F.min(F.when(F.col(N).isNotNull(), order)).getField("name").alias(N),
        F.sum(total).cast(MONEY).alias("Spend"), F.sum("_raw").alias("RawSpend"))


def _with_cumulative(spend: DataFrame) -> DataFrame:
    total = F.sum("Spend").over(Window.partitionBy())
    running = F.sum("Spend").over(
        Window.orderBy(F.col("Spend").desc(), F.col(V).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spend.withColumn("_total", total).withColumn("_running", running)


def vendor_spend_concentration(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Top vendors by spend with share and cumulative share; every vendor tied at rank n
    is kept."""
    cum = _with_cumulative(vendor_spend(purchases))
    ranked = cum.withColumn("SpendRank", F.rank().over(Window.orderBy(F.col("Spend").desc())))
    return ranked.filter(F.col("SpendRank") <= n).select(
        F.col("SpendRank").cast("bigint").alias("SpendRank"), V, N,
        F.col("Spend").alias("TotalPurchaseDollars"),
        round_half_away(percent_of("Spend", "_total"), 2).alias("SharePct"),
        round_half_away(percent_of("_running", "_total"), 2).alias("CumulativeSharePct"))


def vendor_abc_tiers(purchases: DataFrame,
                     cuts: tuple[float, float] = labels.ABC_CUTS) -> DataFrame:
    """ABC tiers by rounded cumulative spend share, with vendor count and spend per tier."""
    cum = _with_cumulative(vendor_spend(purchases))
    tiered = cum.withColumn(
        "ABCTier", labels.abc_tier(round_half_away(percent_of("_running", "_total"), 2), cuts))
    per_tier = (tiered.withColumn("_raw_total", F.sum("RawSpend").over(Window.partitionBy()))
                .groupBy("ABCTier").agg(F.count(F.lit(1)).alias("VendorCount"), F.sum("Spend").alias("_tier_spend"),
                                        F.first("_raw_total").alias("_raw_total")))
    return per_tier.select(
        "ABCTier", F.col("VendorCount").cast("bigint").alias("VendorCount"),
        round_money("_tier_spend").alias("TierSpend"),
        round_half_away(percent_of("_tier_spend", "_raw_total"), 1).alias("TierSharePct"))


def top_vendor_spend_share(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Spend of the n largest vendors against total spend."""
    spend = _priced(purchases).groupBy(V).agg(F.sum("Dollars").alias("Spend"))
    top = spend.orderBy(F.col("Spend").desc_nulls_last()).limit(n).agg(
        F.sum("Spend").alias("TopSpend"))
    total = scalar(spend.agg(F.sum("Spend")))
    return top.withColumn("TotalSpend", total).select(
        F.coalesce("TopSpend", F.lit(0)).cast(MONEY).alias("TopSpend"),
        F.coalesce("TotalSpend", F.lit(0)).cast(MONEY).alias("TotalSpend"),
        percent_of("TopSpend", "TotalSpend").alias("TopSharePct"))
