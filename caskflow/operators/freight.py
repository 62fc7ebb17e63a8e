"""Invoiced freight: totals per vendor and its split over the vendor's purchased brands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY

V, B = "VendorNumber", "Brand"


def vendor_freight_totals(invoices: DataFrame) -> DataFrame:
    """Freight per vendor over every invoice row, repeats and unmatched POs included."""
    return (invoices.filter(F.col(V).isNotNull()).groupBy(V)
            .agg(F.coalesce(F.sum("Freight"), F.lit(0)).cast(MONEY).alias("FreightCost")))


def with_freight_allocation(pairs: DataFrame, freight: DataFrame) -> DataFrame:
    """Add FreightCost to purchase pair totals: vendor freight times the pair's share of the
    vendor's purchase dollars; 0 without a freight row or with non-positive spend.

    The vendor's spend is a grouped sum (partially aggregated, so a vendor with a large
    share of the pairs is still summed across many tasks), put next to its freight and
    joined back to the pairs on the vendor: one row per vendor, which AQE broadcasts when
    it is small and otherwise splits by its skew handling."""
    vendor = (pairs.groupBy(V).agg(F.sum("TotalPurchaseDollars").alias("_vendor_spend"))
              .join(freight.select(V, F.col("FreightCost").alias("_vendor_freight")), V))
    vf, spend = F.col("_vendor_freight"), F.col("_vendor_spend")
    alloc = (vf.cast("double") * F.col("TotalPurchaseDollars").cast("double")
             / spend.cast("double"))
    ok = vf.isNotNull() & (spend > 0)
    return pairs.join(vendor, V, "left").select(
        *pairs.columns, F.when(ok, alloc).otherwise(F.lit(0.0)).alias("FreightCost"))


def pair_freight_allocation(pairs: DataFrame, freight: DataFrame) -> DataFrame:
    return with_freight_allocation(pairs, freight).select(V, B, "FreightCost")


def unallocated_freight_vendors(pairs: DataFrame, freight: DataFrame) -> DataFrame:
    """Vendors whose invoiced freight reaches no pair, and why."""
    spend = pairs.groupBy(V).agg(F.sum("TotalPurchaseDollars").alias("_spend"))
    joined = freight.join(spend, V, "left")
    reason = (F.when(F.col("_spend").isNull(), F.lit("no_cost_basis_purchases"))
              .when(F.col("_spend") <= 0, F.lit("non_positive_spend")))
    return (joined.withColumn("Reason", reason).filter(F.col("Reason").isNotNull())
            .select(V, "FreightCost",
                    F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY).alias("PurchaseDollars"),
                    "Reason"))
