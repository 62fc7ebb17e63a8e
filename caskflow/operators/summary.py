"""vendor_summary: the 23-column KPI table per vendor-brand pair.

Plan shape: purchase pair totals get their freight and stock allocations from grouped sums
per vendor and per brand joined back to the pairs; sales pair totals are joined to them with one full outer join on the pair; the
canonical name (one row per vendor) and the cleaned price list (one row per brand) are
joined last. Every join input is already reduced to at most one row per key, so no join
multiplies rows, and AQE broadcasts the small dimension sides when their measured size
allows it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions import labels
from caskflow.functions.numeric import MONEY
from caskflow.operators.freight import vendor_freight_totals, with_freight_allocation
from caskflow.operators.inventory import brand_average_inventory, with_inventory_allocation
from caskflow.operators.names import vendor_name_map
from caskflow.operators.price_list import price_list_clean
from caskflow.operators.purchases import purchase_pair_totals
from caskflow.operators.sales import sales_pair_totals
from caskflow.sources.landing import Sources

V, B = "VendorNumber", "Brand"

SUMMARY_COLUMNS = [
    "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "ActualPrice",
    "Volume", "TotalPurchaseQuantity", "TotalPurchaseDollars", "TotalSalesQuantity",
    "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax", "FreightCost", "GrossProfit",
    "ProfitMargin", "StockTurnover", "SellThroughRate", "SalesToPurchaseRatio",
    "UnsoldInventoryValue", "ZeroPriceRowsExcluded", "CostBasisAvailable", "RowType",
]


def summary_order() -> list:
    """Output order: purchase dollars desc, sales dollars desc, then the pair."""
    return [F.col("TotalPurchaseDollars").desc(), F.col("TotalSalesDollars").desc(),
            F.col(V).asc(), F.col(B).asc()]


@dataclass(frozen=True)
class SummaryParts:
    """The intermediate tables vendor_summary is built from. ``brand_dollars`` is needed only
    when the pairs are those of some vendors."""

    purchase_pairs: DataFrame
    sales_pairs: DataFrame
    names: DataFrame
    prices: DataFrame
    freight: DataFrame
    avg_inventory: DataFrame
    brand_dollars: DataFrame | None = None


def summary_parts(src: Sources, price: str = "weighted") -> SummaryParts:
    return SummaryParts(
        purchase_pairs=purchase_pair_totals(src.purchases, price),
        sales_pairs=sales_pair_totals(src.sales),
        names=vendor_name_map(src),
        prices=price_list_clean(src.prices),
        freight=vendor_freight_totals(src.invoices),
        avg_inventory=brand_average_inventory(src.begin_inventory, src.end_inventory),
    )


def sales_only_pairs(sales_pairs: DataFrame, purchase_pairs: DataFrame,
                     prices: DataFrame) -> DataFrame:
    """Pairs sold without any cost-basis purchase (zero-price-only pairs included)."""
    only = sales_pairs.join(purchase_pairs.select(V, B), [V, B], "left_anti")
    pl = prices.select(B, F.col("Description").alias("_pl_desc"))
    return (only.join(pl, B, "left")
            .select(V, B, F.coalesce("Description", "_pl_desc").alias("Description"),
                    "TotalSalesQuantity", "TotalSalesDollars"))


def build_vendor_summary(parts: SummaryParts,
                         sales_only_label: str = labels.SALES_ONLY) -> DataFrame:
    p = with_inventory_allocation(
        with_freight_allocation(parts.purchase_pairs, parts.freight), parts.avg_inventory,
        parts.brand_dollars)
    p = p.select(V, B, F.col("Description").alias("_p_desc"), "PurchasePrice",
                 "TotalPurchaseQuantity", "TotalPurchaseDollars", "ZeroPriceRowsExcluded",
                 F.col("FreightCost").alias("_freight"), F.col("StockTurnover").alias("_turn"),
                 F.lit(True).alias("_in_p"))
    s = parts.sales_pairs.select(
        V, B, F.col("Description").alias("_s_desc"), F.col("TotalSalesQuantity").alias("_sq"),
        F.col("TotalSalesDollars").alias("_sd"), F.col("TotalSalesPrice").alias("_sp"),
        F.col("TotalExciseTax").alias("_se"))
    pl = parts.prices.select(B, F.col("Description").alias("_pl_desc"), "ActualPrice",
                             "Volume")
    joined = (p.join(s, [V, B], "full")
              .join(parts.names, V, "left")
              .join(pl, B, "left"))

    in_p = F.col("_in_p").isNotNull()
    zero_m = F.lit(0).cast(MONEY)
    sq = F.coalesce(F.col("_sq"), F.lit(0)).cast("bigint")
    sd = F.coalesce(F.col("_sd"), zero_m).cast(MONEY)
    pq = F.coalesce(F.col("TotalPurchaseQuantity"), F.lit(0)).cast("bigint")
    pd = F.coalesce(F.col("TotalPurchaseDollars"), zero_m).cast(MONEY)
    gross = (sd - F.col("TotalPurchaseDollars")).cast(MONEY)
    d = "double"
    out = joined.select(
        F.col(V), F.col("VendorName"), F.col(B),
        F.when(in_p, F.coalesce("_p_desc", "_pl_desc"))
        .otherwise(F.coalesce("_s_desc", "_pl_desc")).alias("Description"),
        F.when(in_p, F.col("PurchasePrice")).alias("PurchasePrice"),
        F.col("ActualPrice"), F.col("Volume"),
        pq.alias("TotalPurchaseQuantity"), pd.alias("TotalPurchaseDollars"),
        sq.alias("TotalSalesQuantity"), sd.alias("TotalSalesDollars"),
        F.coalesce(F.col("_sp"), zero_m).cast(MONEY).alias("TotalSalesPrice"),
        F.coalesce(F.col("_se"), zero_m).cast(MONEY).alias("TotalExciseTax"),
        F.when(in_p, F.col("_freight")).otherwise(F.lit(0.0)).alias("FreightCost"),
        F.when(in_p, gross).alias("GrossProfit"),
        F.when(in_p & (sd > 0), gross.cast(d) / sd.cast(d) * F.lit(100.0))
        .alias("ProfitMargin"),
        F.when(in_p, F.col("_turn")).alias("StockTurnover"),
        F.when(in_p & (pq > 0), sq.cast(d) / pq.cast(d)).alias("SellThroughRate"),
        F.when(in_p & (pd > 0), sd.cast(d) / pd.cast(d)).alias("SalesToPurchaseRatio"),
        F.when(in_p, F.greatest(pq - sq, F.lit(0)).cast(d) * F.col("PurchasePrice"))
        .otherwise(F.lit(0.0)).alias("UnsoldInventoryValue"),
        F.when(in_p, F.col("ZeroPriceRowsExcluded")).otherwise(F.lit(0)).cast("bigint")
        .alias("ZeroPriceRowsExcluded"),
        F.when(in_p, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("CostBasisAvailable"),
        F.when(in_p & (sd > 0), F.lit(labels.MATCHED))
        .when(in_p, F.lit(labels.PURCHASE_ONLY))
        .otherwise(F.lit(sales_only_label)).alias("RowType"),
    )
    return out


def vendor_summary(src: Sources, price: str = "weighted") -> DataFrame:
    """The vendor_summary table for the given cleaned sources (unsorted); ``price`` picks
    the unit-cost rule of purchase_pair_totals."""
    return build_vendor_summary(summary_parts(src, price))
