"""The list-price catalogue: one row per brand, and reports on its dirt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.scalars import side_by_side

B = "Brand"


def price_list_clean(prices: DataFrame) -> DataFrame:
    """One row per Brand: smallest Description, then highest Price, then smallest Volume,
    nulls last in each.

    The pick is a min over a struct that spells that order (a null flag before each value,
    the price negated), so it is an aggregate that combines map-side: a brand listed on a
    third of the rows never lands in one task. One row per brand means joining this result
    never multiplies rows."""
    d, p, v = F.col("Description"), F.col("Price"), F.col("Volume")
    best = F.min(F.struct(d.isNull(), d, p.isNull(), -p, v.isNull(), v, p.alias("_price")))
    return (prices.filter(F.col(B).isNotNull()).groupBy(B).agg(best.alias("_b"))
            .select(B, F.col("_b.Description").alias("Description"),
                    F.col("_b._price").alias("ActualPrice"),
                    F.col("_b.Volume").cast("decimal(18,4)").alias("Volume")))


def price_list_quality(prices: DataFrame) -> DataFrame:
    """Unusable volumes and whether any brand is listed more than once."""
    per_brand = prices.filter(F.col(B).isNotNull()).groupBy(B).agg(
        F.count(F.lit(1)).alias("n"))
    totals = prices.agg(F.count_if(F.col("Volume").isNull()).alias("unknown_volume_rows"),
                        F.count(F.lit(1)).alias("price_list_rows"))
    brands = per_brand.agg(F.count(F.lit(1)).alias("distinct_brands"),
                           F.coalesce(F.max(F.col("n") > 1), F.lit(False))
                           .alias("brand_fanout"))
    return side_by_side(totals, brands)


def price_list_repeated_brands(prices: DataFrame) -> DataFrame:
    """Brands carried on more than one row, how their rows differ, and what is kept."""
    dup = (prices.filter(F.col(B).isNotNull()).groupBy(B).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("Description").alias("Descriptions"),
        F.count_distinct("Price").alias("Prices"),
        F.min("Price").alias("MinPrice"), F.max("Price").alias("MaxPrice"))
        .filter(F.col("Rows") > 1))
    kept = price_list_clean(prices).select(B, F.col("Description").alias("KeptDescription"))
    return dup.join(kept, B, "left").select(
        B, "Rows", "Descriptions", "Prices", "MinPrice", "MaxPrice", "KeptDescription")
