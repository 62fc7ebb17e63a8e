"""Vendor names: the canonical name per vendor, its variants and every spelling seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.sources.landing import Sources

V, N = "VendorNumber", "VendorName"


def vendor_name_rows(src: Sources) -> DataFrame:
    """(VendorNumber, VendorName, Source) from every row of the three tables naming vendors,
    without rows whose number or name is null. Repeated rows stay."""
    return name_rows_of(src.purchases, src.sales, src.invoices)


def name_rows_of(purchases: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    parts = [
        purchases.select(V, N, F.lit("purchases").alias("Source")),
        sales.select(V, N, F.lit("sales").alias("Source")),
        invoices.select(V, N, F.lit("invoices").alias("Source")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.filter(F.col(V).isNotNull() & F.col(N).isNotNull())


COUNT_COLUMNS = ("purchase_rows", "sales_rows", "invoice_rows", "total_rows")


def name_counts(src: Sources) -> DataFrame:
    """Rows per (vendor, name) and source. Partial aggregation keeps the shuffle to one
    row per distinct spelling and task, however hot a vendor is."""
    return counts_of_rows(vendor_name_rows(src))


def merge_name_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Name counts of two inputs added key by key."""
    return a.unionByName(b).groupBy(V, N).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def counts_of_rows(rows: DataFrame) -> DataFrame:
    src_col = F.col("Source")
    return rows.groupBy(V, N).agg(
        F.count_if(src_col == "purchases").alias("purchase_rows"),
        F.count_if(src_col == "sales").alias("sales_rows"),
        F.count_if(src_col == "invoices").alias("invoice_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def pick_canonical(counts: DataFrame) -> DataFrame:
    """The name on the most rows per vendor; a tie goes to the smaller name."""
    w = Window.partitionBy(V).orderBy(F.col("total_rows").desc(), F.col(N).asc())
    return (counts.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).select(V, N))


def vendor_name_map(src: Sources) -> DataFrame:
    """One canonical name per vendor number."""
    return pick_canonical(name_counts(src))


def vendor_name_variants(src: Sources) -> DataFrame:
    """Vendors with a canonical name, and how many of them carry more than one name."""
    return variants_of_counts(name_counts(src))


def variants_of_counts(counts: DataFrame) -> DataFrame:
    per_vendor = counts.groupBy(V).agg(F.count(F.lit(1)).alias("names"))
    return per_vendor.agg(
        F.count(F.lit(1)).alias("canonical_vendor_count"),
        F.count_if(F.col("names") > 1).alias("vendor_name_variants_detected"),
    )


def spellings_of_counts(counts: DataFrame) -> DataFrame:
    """Every spelling of each vendor's name with its row count per source. The counts are read
    twice, so keep them first."""
    canonical = pick_canonical(counts).withColumnRenamed(N, "_canonical")
    return (counts.join(canonical, V, "left")
            .select(V, N, "purchase_rows", "sales_rows", "invoice_rows", "total_rows",
                    F.coalesce(F.col(N) == F.col("_canonical"), F.lit(False))
                    .alias("is_canonical")))
