"""Capital tied in unsold purchased stock, by vendor name and by pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import labels
from caskflow.functions.numeric import (
    exact_sum, micro_units, percent_of, round_half_away, round_money,
)
from caskflow.functions.scalars import scalar

V, B, N = "VendorNumber", "Brand", "VendorName"


def _costed(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("CostBasisAvailable") == 1)


def _cents(micro: Column) -> Column:
    """Millionths to whole cents, half away from zero (exact decimal arithmetic)."""
    return F.round(micro / F.lit(10000), 0).cast("decimal(38,0)")


def unsold_capital_by_vendor(summary: DataFrame, n: int = 10) -> DataFrame:
    """Top vendor names by unsold value with share and cumulative share of the total.

    Group values are kept as exact cents, so the total and running sums do not depend on
    row order; the whole-table windows run over one row per vendor name."""
    g = _costed(summary).groupBy(N).agg(
        F.sum(micro_units("UnsoldInventoryValue")).alias("_micro"),
        F.count(F.lit(1)).alias("SKUCount"))
    g = g.withColumn("_cents", _cents(F.coalesce(F.col("_micro"), F.lit(0))))
    order = [F.col("_cents").desc(), F.col(N).asc_nulls_last()]
    total = F.sum("_cents").over(Window.partitionBy())
    running = F.sum("_cents").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (g.withColumn("_total", total).withColumn("_running", running)
              .withColumn("UnsoldRank",
                          F.rank().over(Window.orderBy(F.col("_cents").desc())))
              .withColumn("_rn", F.row_number().over(Window.orderBy(*order))))
    value = F.col("_cents").cast("double") / F.lit(100.0)
    total_v = F.col("_total").cast("double") / F.lit(100.0)
    running_v = F.col("_running").cast("double") / F.lit(100.0)
    return ranked.filter(F.col("_rn") <= n).select(
        N, value.alias("UnsoldValue"), F.col("SKUCount").cast("bigint").alias("SKUCount"),
        round_half_away(percent_of(value, total_v), 2).alias("ShareOfTotalPct"),
        round_half_away(percent_of(running_v, total_v), 2).alias("CumulativeSharePct"),
        F.col("UnsoldRank").cast("bigint").alias("UnsoldRank"))


def top_unsold_skus(summary: DataFrame, n: int = 15) -> DataFrame:
    """The n pairs with the most unsold purchased value, with sell-through and a band."""
    u = F.col("UnsoldInventoryValue")
    rows = _costed(summary).filter(u > 0)
    top = rows.orderBy(u.desc(), F.col(V).asc(), F.col(B).asc()).limit(n)
    rate = F.col("SellThroughRate")
    return top.select(
        V, B, N, "Description",
        round_money("TotalPurchaseDollars").alias("TotalPurchased"),
        round_money("TotalSalesDollars").alias("TotalSold"),
        round_half_away(u, 2).alias("UnsoldValue"),
        round_half_away(rate * F.lit(100.0), 1).alias("SellThroughPct"),
        labels.sell_through_status(rate).alias("SellThroughStatus"),
        F.rank().over(Window.orderBy(u.desc())).cast("bigint").alias("UnsoldRank"))


def low_sell_through_vendors(summary: DataFrame, min_purchase: float | None = 1000,
                             min_ratio: float = 20) -> DataFrame:
    """Vendor names whose unsold share of procured value is above ``min_ratio`` percent,
    over pairs bought for more than ``min_purchase`` (no floor when None)."""
    rows = _costed(summary)
    if min_purchase is not None:
        rows = rows.filter(F.col("TotalPurchaseDollars") > min_purchase)
    g = rows.groupBy(N).agg(
        F.count(F.lit(1)).alias("SKUCount"),
        F.sum("TotalPurchaseDollars").alias("_p"),
        exact_sum("UnsoldInventoryValue").alias("_u"))
    ratio = round_half_away(percent_of("_u", "_p"), 1)
    return (g.withColumn("UnsoldRatioPct", ratio).filter(F.col("UnsoldRatioPct") > min_ratio)
            .select(N, F.col("SKUCount").cast("bigint").alias("SKUCount"),
                    round_money("_p").alias("TotalProcured"),
                    round_half_away("_u", 2).alias("TotalUnsold"), "UnsoldRatioPct"))


def stalled_vendors(summary: DataFrame, min_ratio: float = 80) -> DataFrame:
    """Vendor names with more than ``min_ratio`` percent of procured value unsold."""
    return low_sell_through_vendors(summary, min_purchase=None, min_ratio=min_ratio)


def top_vendor_unsold_share(summary: DataFrame, n: int = 10) -> DataFrame:
    """Unsold value of the n vendor names holding most, against the total."""
    g = _costed(summary).groupBy(N).agg(
        F.coalesce(F.sum(micro_units("UnsoldInventoryValue")), F.lit(0)).alias("_micro"))
    top = g.orderBy(F.col("_micro").desc()).limit(n).agg(F.sum("_micro").alias("_top"))
    total = scalar(g.agg(F.sum("_micro")))
    top_v = F.coalesce(F.col("_top"), F.lit(0)).cast("double") / F.lit(1e6)
    all_v = F.coalesce(total, F.lit(0)).cast("double") / F.lit(1e6)
    return top.select(top_v.alias("TopUnsold"), all_v.alias("TotalUnsold"),
                                       percent_of(top_v, all_v).alias("TopSharePct"))
