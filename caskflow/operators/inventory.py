"""Stock value per brand from the two snapshots, and its split over the brand's vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY

V, B = "VendorNumber", "Brand"


def brand_average_inventory(begin: DataFrame, end: DataFrame) -> DataFrame:
    """Opening and closing stock value per brand and their average.

    The snapshots are tagged and unioned, then summed once per brand; that is one shuffle
    where a full outer join of two aggregates would take three."""
    def value(df: DataFrame, tag: str) -> DataFrame:
        v = F.coalesce(F.col("onHand"), F.lit(0)) * F.coalesce(F.col("Price"), F.lit(0))
        return df.filter(F.col(B).isNotNull()).select(B, F.lit(tag).alias("_snap"),
                                                      v.alias("_value"))
    both = value(begin, "begin").unionByName(value(end, "end"))
    per_brand = both.groupBy(B).agg(
        F.coalesce(F.sum(F.when(F.col("_snap") == "begin", F.col("_value"))), F.lit(0))
        .cast(MONEY).alias("BeginValue"),
        F.coalesce(F.sum(F.when(F.col("_snap") == "end", F.col("_value"))), F.lit(0))
        .cast(MONEY).alias("EndValue"))
    avg = (F.col("BeginValue") + F.col("EndValue")).cast("double") / F.lit(2.0)
    return per_brand.withColumn("AvgInventoryValue", avg)


def brand_purchases(pairs: DataFrame) -> DataFrame:
    """Purchase dollars per brand over all its vendors."""
    return pairs.groupBy(B).agg(F.sum("TotalPurchaseDollars").alias("BrandDollars"))


def with_inventory_allocation(pairs: DataFrame, avg_inventory: DataFrame,
                              brand_dollars: DataFrame | None = None) -> DataFrame:
    """Add InventoryShare, AllocatedAvgInventoryValue (null when the brand has no stock row)
    and StockTurnover to purchase pair totals.

    The brand's purchase total is a grouped sum over pair rows, kept for stocked brands
    and joined back to the pairs on Brand, one row per brand. Give ``brand_dollars``, as
    brand_purchases makes it, when ``pairs`` lacks some vendors of its brands."""
    totals = brand_purchases(pairs) if brand_dollars is None else brand_dollars
    brand = (totals.select(B, F.col("BrandDollars").alias("_brand_total"))
             .join(avg_inventory.select(B, "AvgInventoryValue"), B))
    brand_total = F.col("_brand_total")
    share = F.when(brand_total == 0, F.lit(0.0)).otherwise(
        F.col("TotalPurchaseDollars").cast("double") / brand_total.cast("double"))
    with_share = pairs.join(brand, B, "left").select(
        *pairs.columns, "AvgInventoryValue",
        F.when(F.col("AvgInventoryValue").isNotNull(), share).alias("InventoryShare"))
    allocated = F.col("AvgInventoryValue") * F.col("InventoryShare")
    turnover = F.when(allocated > 0, F.col("TotalPurchaseDollars").cast("double") / allocated)
    return with_share.select(*pairs.columns, "InventoryShare",
                             allocated.alias("AllocatedAvgInventoryValue"),
                             turnover.alias("StockTurnover"))


def pair_inventory_allocation(pairs: DataFrame, avg_inventory: DataFrame) -> DataFrame:
    """Each stocked brand's average value split over its vendors by purchase dollars."""
    return (with_inventory_allocation(pairs, avg_inventory)
            .filter(F.col("InventoryShare").isNotNull())
            .select(V, B, "InventoryShare", "AllocatedAvgInventoryValue"))


def pair_stock_turnover(pairs: DataFrame, avg_inventory: DataFrame) -> DataFrame:
    """Purchase dollars over the pair's allocated average stock value, null without stock."""
    return with_inventory_allocation(pairs, avg_inventory).select(V, B, "StockTurnover")


def unmatched_inventory_brands(pairs: DataFrame, avg_inventory: DataFrame) -> DataFrame:
    """Stocked brands that no cost-basis purchase explains."""
    return (avg_inventory.join(pairs.select(B), B, "left_anti")
            .select(B, "AvgInventoryValue"))
