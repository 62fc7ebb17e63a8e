"""Checks between and within deliveries: invoices against orders, repeated rows, and brands
with one supplier only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY, percent_of
from caskflow.operators.entities import vendor_entity_groups
from caskflow.operators.purchases import purchase_pair_totals
from caskflow.sources.landing import Sources

V, B, PO = "VendorNumber", "Brand", "PONumber"


def invoice_order_match(src: Sources) -> DataFrame:
    """Per vendor and order, purchased and invoiced quantity and dollars, and whether they
    agree. Both sources are stacked and summed once; a null vendor is a vendor of its own."""
    def part(df: DataFrame, side: str, other: str) -> DataFrame:
        columns = {f"{side}Quantity": F.col("Quantity"), f"{side}Dollars": F.col("Dollars"), f"{side}Rows": F.lit(1),
                   f"{other}Quantity": F.lit(0), f"{other}Dollars": F.lit(0), f"{other}Rows": F.lit(0)}
        return df.select(V, PO, *[F.coalesce(c, F.lit(0)).cast("decimal(18,2)" if "Dollars" in n else "bigint").alias(n)
                                  for n, c in columns.items()])

    sums = (part(src.purchases, "Purchase", "Invoiced").unionByName(part(src.invoices, "Invoiced", "Purchase")).groupBy(V, PO)
            .agg(*[F.sum(f"{side}{c}").cast(MONEY if c == "Dollars" else "bigint").alias(f"{side}{c}")
                   for side in ("Purchase", "Invoiced") for c in ("Quantity", "Dollars", "Rows")]))
    equal = ((F.col("PurchaseQuantity") == F.col("InvoicedQuantity"))
             & (F.abs(F.col("PurchaseDollars") - F.col("InvoicedDollars")) < F.lit("0.01").cast("decimal(3,2)")))
    status = (F.when(F.col("InvoicedRows") == 0, "not_invoiced").when(F.col("PurchaseRows") == 0, "no_purchase_lines")
              .when(equal, "matched").otherwise("differs"))
    return sums.select(V, PO, "PurchaseQuantity", "PurchaseDollars", "InvoicedQuantity", "InvoicedDollars",
                       F.col("InvoicedRows").alias("Invoices"), status.alias("Status"))


def repeated_rows(name: str, raw: DataFrame, dollars: str | None) -> DataFrame:
    """One row: how many rows of a source repeat an earlier one in all columns, and the
    dollars that these surplus rows add. ``dollars`` names the amount, if it has one.

    Rows are told apart by 128 bits of hashes, so that no task holds or sends whole rows. The
    hashes skip nulls; the null flags tell where they are."""
    columns = [F.col(f"`{c}`") for c in raw.columns]
    values = [*columns, *[c.isNull() for c in columns]]
    amount = F.col(dollars) if dollars else F.lit(None)
    sets = (raw.groupBy(F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_hash2"))
            .agg(F.count(F.lit(1)).alias("_times"), F.max(amount).alias("_amount")))
    surplus = F.col("_times") - 1
    added = F.coalesce(F.sum(F.col("_amount") * surplus), F.lit(0)) if dollars else F.lit(None)
    return sets.agg(F.coalesce(F.sum("_times"), F.lit(0)).alias("rows"), F.coalesce(F.sum(surplus), F.lit(0)).alias("repeated_rows"),
                    added.cast(MONEY).alias("repeated_dollars")).select(F.lit(name).alias("source"), "*")


def sole_source_exposure(src: Sources) -> DataFrame:
    """Per vendor, brands and spend, and the part of both that no other supplier delivers.
    Vendor numbers of one entity group are one supplier."""
    pairs = purchase_pair_totals(src.purchases).select(V, B, "TotalPurchaseDollars")
    supplied = (pairs.join(vendor_entity_groups(src).select(V, "GroupId"), V, "left")
                .withColumn("Supplier", F.coalesce("GroupId", V)))
    sole = supplied.groupBy(B).agg((F.min("Supplier") == F.max("Supplier")).alias("Sole"))
    totals = supplied.join(sole, B).groupBy(V).agg(
        F.count(B).alias("Brands"), F.sum("TotalPurchaseDollars").cast(MONEY).alias("PurchaseDollars"),
        F.count_if("Sole").alias("SoleSourceBrands"),
        F.coalesce(F.sum(F.when(F.col("Sole"), F.col("TotalPurchaseDollars"))), F.lit(0)).cast(MONEY).alias("SoleSourceDollars"))
    return totals.withColumn("SoleSourcePct", percent_of("SoleSourceDollars", "PurchaseDollars"))
