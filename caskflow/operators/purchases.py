"""Purchase lines rolled up to vendor-brand pairs and to purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY

V, B, PO = "VendorNumber", "Brand", "PONumber"


def has_cost_basis(price: str = "PurchasePrice"):
    """A line carries a cost basis when its unit cost is neither null nor zero."""
    return F.coalesce(F.col(price), F.lit(0)) != 0


def purchase_desc_rollup(purchases: DataFrame) -> DataFrame:
    """Lines with both keys reduced to (vendor, brand, Description) with additive counts and
    sums. The buffers are fixed-width, so the aggregation over raw lines stays a hash
    aggregate; the string minimum is taken afterwards on this small result. The rollup is
    mergeable: two rollups summed by key give the rollup of both inputs."""
    basis = has_cost_basis()
    lines = purchases.filter(F.col(V).isNotNull() & F.col(B).isNotNull())
    return lines.groupBy(V, B, "Description").agg(
        F.count_if(basis).alias("basis_lines"),
        F.count_if(~basis).alias("zero_lines"),
        F.sum(F.when(basis, F.col("Quantity"))).alias("qty"),
        F.sum(F.when(basis, F.col("Dollars"))).alias("dollars"),
        F.sum(F.when(basis, F.col("PurchasePrice"))).alias("price_sum"),
    )


def merge_purchase_rollups(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy(V, B, "Description").agg(
        *[F.sum(c).alias(c) for c in ("basis_lines", "zero_lines", "qty", "dollars",
                                      "price_sum")])


def pair_totals_from_rollup(rollup: DataFrame, price: str = "weighted") -> DataFrame:
    """Per pair with at least one cost-basis line: smallest Description of those lines,
    quantity, dollars, unit cost and the count of zero-price lines left out.

    ``price='weighted'`` is dollars / quantity, with the plain mean of the line prices when
    quantity is not positive; ``price='mean'`` is always the plain mean of line prices."""
    if price not in ("weighted", "mean"):
        raise ValueError(f"unknown price rule: {price}")
    pair = rollup.groupBy(V, B).agg(
        F.min(F.when(F.col("basis_lines") > 0, F.col("Description"))).alias("Description"),
        F.sum("basis_lines").alias("basis_lines"),
        F.sum("zero_lines").alias("ZeroPriceRowsExcluded"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("TotalPurchaseQuantity"),
        F.coalesce(F.sum("dollars"), F.lit(0)).cast(MONEY).alias("TotalPurchaseDollars"),
        F.sum("price_sum").alias("price_sum"),
    ).filter(F.col("basis_lines") > 0)
    qty = F.col("TotalPurchaseQuantity")
    weighted = F.col("TotalPurchaseDollars").cast("double") / qty.cast("double")
    mean = F.col("price_sum").cast("double") / F.col("basis_lines").cast("double")
    return pair.select(
        V, B, "Description",
        (F.when(qty > 0, weighted).otherwise(mean) if price == "weighted" else mean)
        .alias("PurchasePrice"),
        "TotalPurchaseQuantity", "TotalPurchaseDollars",
        F.col("ZeroPriceRowsExcluded").cast("bigint").alias("ZeroPriceRowsExcluded"),
    )


def purchase_pair_totals(purchases: DataFrame, price: str = "weighted") -> DataFrame:
    """Per (vendor, brand), totals over the lines that carry a cost basis.

    Two steps: per (pair, Description) on the raw lines, then per pair on that small
    result. Pairs with only zero-price lines are dropped."""
    return pair_totals_from_rollup(purchase_desc_rollup(purchases), price)


def zero_price_audit(purchases: DataFrame) -> DataFrame:
    """Per pair with any null or zero unit cost: those lines, all lines, and their dollars."""
    zero = ~has_cost_basis()
    return (purchases.filter(F.col(V).isNotNull() & F.col(B).isNotNull())
            .groupBy(V, B).agg(
                F.count_if(zero).alias("ZeroPriceRows"),
                F.count(F.lit(1)).alias("Lines"),
                F.coalesce(F.sum(F.when(zero, F.col("Dollars"))), F.lit(0)).cast(MONEY)
                .alias("ZeroDollars"))
            .filter(F.col("ZeroPriceRows") > 0))


def purchase_order_receipts(purchases: DataFrame) -> DataFrame:
    """One row per (vendor, PO): order date, first and last receipt, lead time and lines.

    Needs both keys and both dates; zero-price lines count. Lead time runs from the
    earliest order date to the last receipt, negative when received before ordered.
    """
    lines = purchases.filter(F.col(V).isNotNull() & F.col(PO).isNotNull()
                             & F.col("PODate").isNotNull()
                             & F.col("ReceivingDate").isNotNull())
    orders = lines.groupBy(V, PO).agg(
        F.min("PODate").alias("PODate"),
        F.min("ReceivingDate").alias("FirstReceivingDate"),
        F.max("ReceivingDate").alias("LastReceivingDate"),
        F.count(F.lit(1)).alias("Lines"),
    )
    return orders.select(
        V, PO, "PODate", "FirstReceivingDate", "LastReceivingDate",
        F.datediff("LastReceivingDate", "PODate").cast("bigint").alias("LeadTimeDays"),
        "Lines")
