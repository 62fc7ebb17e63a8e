"""Vendor-level and brand-level views of vendor_summary for reviews and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY, exact_sum, percent_of
from caskflow.functions.scalars import scalar

V, B, N = "VendorNumber", "Brand", "VendorName"


def vendor_scorecard(summary: DataFrame, lead_time: DataFrame, otif: DataFrame,
                     names: DataFrame) -> DataFrame:
    """One row per vendor: spend, sales, profit, unsold capital, freight, lead time and
    on-time delivery. The spend share divides by the total spend, a scalar subquery."""
    costed = F.col("CostBasisAvailable") == 1
    per_v = summary.filter(F.col(V).isNotNull()).groupBy(V).agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.coalesce(F.sum(F.when(costed, F.col("TotalPurchaseDollars"))), F.lit(0)).cast(MONEY)
        .alias("PurchaseDollars"),
        F.coalesce(F.sum("TotalSalesDollars"), F.lit(0)).cast(MONEY).alias("SalesDollars"),
        F.coalesce(F.sum("GrossProfit"), F.lit(0)).cast(MONEY).alias("GrossProfit"),
        F.sum(F.when(costed, F.col("TotalSalesDollars"))).alias("_costed_sales"),
        F.coalesce(exact_sum("UnsoldInventoryValue"), F.lit(0.0)).alias("UnsoldValue"),
        F.coalesce(exact_sum("FreightCost"), F.lit(0.0)).alias("FreightCost"))
    total = scalar(per_v.agg(F.sum("PurchaseDollars")))
    lt = lead_time.select(V, "AvgLeadTimeDays")
    ot = otif.select(V, "OTIFRatePct", "VendorReliabilityTier")
    j = (per_v.join(names, V, "left")
         .join(lt, V, "left").join(ot, V, "left"))
    return j.select(
        V, N, F.col("Pairs").cast("bigint").alias("Pairs"), "PurchaseDollars",
        "SalesDollars", "GrossProfit",
        percent_of("GrossProfit", "_costed_sales").alias("MarginPct"),
        "UnsoldValue", "FreightCost",
        percent_of("PurchaseDollars", total).alias("SpendSharePct"),
        "AvgLeadTimeDays", "OTIFRatePct", "VendorReliabilityTier")


def dashboard_scope(summary: DataFrame, sell_through_cap: float | None = None,
                    turnover_cap: float | None = None) -> DataFrame:
    """Positive-margin rows of vendor_summary, with optional caps on two ratio columns."""
    out = summary.filter(F.col("ProfitMargin") > 0)
    for name, cap in (("SellThroughRate", sell_through_cap), ("StockTurnover", turnover_cap)):
        if cap is not None:
            c = F.col(name)
            out = out.withColumn(name, F.when(c > cap, F.lit(float(cap))).otherwise(c))
    return out


def top_volume_skus(summary: DataFrame, n: int = 20) -> DataFrame:
    """The n brands with the most units sold across their vendors."""
    per_b = summary.groupBy(B).agg(
        F.min("Description").alias("Description"),
        F.sum("TotalSalesQuantity").cast("bigint").alias("UnitsSold"),
        F.sum("TotalSalesDollars").cast(MONEY).alias("SalesDollars"))
    return (per_b.orderBy(F.col("UnitsSold").desc(), F.col(B).asc()).limit(n)
            .select(B, "Description", "UnitsSold", "SalesDollars"))
