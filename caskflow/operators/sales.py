"""Sale lines rolled up to vendor-brand pairs and to months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY, as_double, round_half_away

V, B = "VendorNumber", "Brand"


def sales_desc_rollup(sales: DataFrame) -> DataFrame:
    """Lines with both keys reduced to (vendor, brand, Description) with additive sums;
    mergeable like the purchase rollup."""
    lines = sales.filter(F.col(V).isNotNull() & F.col(B).isNotNull())
    return lines.groupBy(V, B, "Description").agg(
        F.sum("SalesQuantity").alias("q"), F.sum("SalesDollars").alias("d"),
        F.sum("SalesPrice").alias("p"), F.sum("ExciseTax").alias("e"))


def merge_sales_rollups(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy(V, B, "Description").agg(
        *[F.sum(c).alias(c) for c in ("q", "d", "p", "e")])


def sales_totals_from_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy(V, B).agg(
        F.min("Description").alias("Description"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("TotalSalesQuantity"),
        F.coalesce(F.sum("d"), F.lit(0)).cast(MONEY).alias("TotalSalesDollars"),
        F.coalesce(F.sum("p"), F.lit(0)).cast(MONEY).alias("TotalSalesPrice"),
        F.coalesce(F.sum("e"), F.lit(0)).cast(MONEY).alias("TotalExciseTax"),
    )


def sales_pair_totals(sales: DataFrame) -> DataFrame:
    """Per (vendor, brand): units, dollars, summed unit prices and excise over all lines.

    Undated lines count here. Two-step aggregation as for purchases keeps string
    minimums out of the aggregation over raw lines."""
    return sales_totals_from_rollup(sales_desc_rollup(sales))


def year_month(date_col: str):
    return F.date_format(F.col(date_col), "yyyy-MM")


def monthly_pair_sales(sales: DataFrame) -> DataFrame:
    """Units and dollars per (vendor, brand, month) over dated lines, without names."""
    lines = sales.filter(F.col(V).isNotNull() & F.col(B).isNotNull()
                         & F.col("SalesDate").isNotNull())
    months = lines.groupBy(V, B, F.trunc("SalesDate", "month").alias("Month")).agg(
        F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("bigint").alias("MonthlyQuantity"),
        F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast(MONEY).alias("MonthlyDollars"))
    return months.select(V, B, year_month("Month").alias("YearMonth"), "MonthlyQuantity", "MonthlyDollars")


def vendor_sales_monthly(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Units and dollars per vendor, brand and month, with the canonical vendor name."""
    return (monthly_pair_sales(sales).join(names, V, "left")
            .select(V, B, "YearMonth", "MonthlyQuantity", "MonthlyDollars", "VendorName"))


def vendor_monthly_sales_trend(monthly: DataFrame) -> DataFrame:
    """Per vendor and month, sales and the change against the vendor's previous month.

    The lag window is partitioned by vendor over month rows, so even the hottest vendor
    contributes only one row per month to it."""
    per_vendor = monthly.groupBy(V, "YearMonth").agg(
        F.sum("MonthlyQuantity").cast("bigint").alias("MonthlyQuantity"),
        F.sum("MonthlyDollars").cast(MONEY).alias("MonthlyDollars"))
    w = Window.partitionBy(V).orderBy("YearMonth")
    prev = F.lag("MonthlyDollars").over(w)
    out = per_vendor.withColumn("PrevMonthDollars", prev)
    change = F.when(F.col("PrevMonthDollars") != 0, F.lit(100.0) * as_double(
        F.col("MonthlyDollars") - F.col("PrevMonthDollars")) / as_double("PrevMonthDollars"))
    return out.select(V, "YearMonth", "MonthlyQuantity", "MonthlyDollars",
                      "PrevMonthDollars", round_half_away(change, 1).alias("MoMChangePct"))
