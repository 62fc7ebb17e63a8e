"""Profitability analyses over vendor_summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions import labels
from caskflow.functions.numeric import (
    MONEY, exact_sum, percent_of, round_half_away, round_money,
)
from caskflow.functions.scalars import scalar
from caskflow.session import checkpoint_dir

V, B, N = "VendorNumber", "Brand", "VendorName"


def _costed(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("CostBasisAvailable") == 1)


def vendor_profit_ranking(summary: DataFrame, n: int = 15) -> DataFrame:
    """Top vendor names by gross profit on costed, sold pairs, with margin and tier."""
    rows = _costed(summary).filter(F.col("TotalSalesDollars") > 0)
    g = rows.groupBy(N).agg(
        round_money(F.sum("TotalSalesDollars")).alias("TotalSales"),
        round_money(F.sum("TotalPurchaseDollars")).alias("TotalPurchase"),
        round_money(F.sum("GrossProfit")).alias("GrossProfit"))
    m = F.when(F.col("TotalSales") != 0, F.col("GrossProfit").cast("double")
               / F.col("TotalSales").cast("double") * F.lit(100.0))
    top = g.orderBy(F.col("GrossProfit").desc(), F.col(N).asc_nulls_last()).limit(n)
    return top.select(
        N, "TotalSales", "TotalPurchase", "GrossProfit",
        round_half_away(m, 2).alias("MarginPct"),
        F.rank().over(Window.orderBy(F.col("GrossProfit").desc())).cast("bigint")
        .alias("GPRank"),
        labels.margin_tier(m).alias("MarginTier"))


def negative_margin_skus(summary: DataFrame, min_sales: float = 50000, n: int = 10) -> DataFrame:
    """The n material pairs with the worst negative margin above -100 percent."""
    m = F.col("ProfitMargin")
    rows = _costed(summary).filter((F.col("TotalSalesDollars") > min_sales)
                                   & (m > -100) & (m < 0))
    top = rows.orderBy(m.asc(), F.col(V).asc(), F.col(B).asc()).limit(n)
    return top.select(
        V, N, B, "Description",
        round_money("TotalSalesDollars").alias("AnnualSales"),
        round_money("TotalPurchaseDollars").alias("AnnualCost"),
        round_money("GrossProfit").alias("GrossProfit"),
        round_half_away(m, 2).alias("MarginPct"),
        F.rank().over(Window.orderBy(m.asc())).cast("bigint").alias("WorstMarginRank"))


def margin_positions(rows: DataFrame, value: str, keys: list[str],
                     parts: int | None = None) -> DataFrame:
    """Give every row its 1-based position in ascending ``value`` order (ties by ``keys``)
    without sorting all rows in one task.

    Rows are range-partitioned on the whole sort key (value, then keys), so a value shared
    by a third of the rows is still split across partitions by its keys. Each partition is
    sorted and its rows numbered in that order; partition counts give every partition its
    starting offset (one row per partition, the bound that lets them be broadcast). The
    numbered rows are checkpointed into the shared folder once, so the counts and the
    positions come from the same partition assignment, even if a task is retried."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(value).asc()] + [F.col(k).asc_nulls_last() for k in keys]
    part = F.spark_partition_id().cast("bigint")
    numbered = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_part", part)
                .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part, 33))
                .checkpoint())
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("_pos", F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def margin_quartiles(summary: DataFrame, buckets: int = 4) -> DataFrame:
    """Costed, sold pairs with margin in [-100, 100] cut into equal-count groups by margin.

    Group sizes differ by at most one, the first groups taking the extra rows."""
    m = F.col("ProfitMargin")
    rows = (_costed(summary).filter((F.col("TotalSalesDollars") > 0) & m.between(-100, 100))
            .select(V, B, "ProfitMargin"))
    pos = margin_positions(rows, "ProfitMargin", [V, B])
    n_rows = scalar(pos.agg(F.count(F.lit(1))))
    k = F.lit(buckets)
    base = F.floor(n_rows / k)
    extra = n_rows - base * k
    big = (base + 1) * extra
    p = F.col("_pos")
    q = F.when(p <= big, F.ceil(p / (base + 1))).otherwise(
        extra + F.ceil(F.try_divide(p - big, base)))
    grouped = pos.withColumn("Quartile", q.cast("bigint"))
    out = grouped.groupBy("Quartile").agg(
        F.count(F.lit(1)).alias("SKUCount"), F.min(m).alias("_min"),
        exact_sum(m).alias("_sum"), F.max(m).alias("_max"))
    return out.select(
        "Quartile", F.col("SKUCount").cast("bigint").alias("SKUCount"),
        round_half_away("_min", 1).alias("MinMarginPct"),
        round_half_away(F.col("_sum") / F.col("SKUCount").cast("double"), 1)
        .alias("AvgMarginPct"),
        round_half_away("_max", 1).alias("MaxMarginPct"))


def portfolio_margin(summary: DataFrame) -> DataFrame:
    """Total sales, gross profit and margin over pairs both bought and sold."""
    rows = summary.filter(F.col("RowType") == labels.MATCHED)
    agg = rows.agg(F.coalesce(F.sum("TotalSalesDollars"), F.lit(0)).cast(MONEY)
                   .alias("TotalSales"),
                   F.coalesce(F.sum("GrossProfit"), F.lit(0)).cast(MONEY)
                   .alias("TotalGrossProfit"))
    return agg.withColumn("PortfolioMarginPct",
                          percent_of("TotalGrossProfit", "TotalSales"))


def top_profit_skus(summary: DataFrame, n: int = 5) -> DataFrame:
    """The n pairs with the highest gross profit."""
    return (summary.filter(F.col("GrossProfit").isNotNull())
            .orderBy(F.col("GrossProfit").desc(), F.col(V).asc(), F.col(B).asc()).limit(n)
            .select(V, N, B, "Description", "TotalSalesDollars", "TotalPurchaseDollars",
                    "GrossProfit", "ProfitMargin"))


def approx_margin_quartile_bounds(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile margins of costed, sold pairs with margin
    in [-100, 100], and the exact row count.

    percentile_approx keeps a fixed-size sketch per task and merges sketches, so no sort of
    all margins is needed; each returned value is a margin of some input row, with rank
    error about 1/accuracy of the row count."""
    m = F.col("ProfitMargin")
    rows = _costed(summary).filter((F.col("TotalSalesDollars") > 0) & m.between(-100, 100))
    q = rows.agg(F.count(F.lit(1)).alias("RowCount"),
                 F.percentile_approx(m, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(F.col("RowCount").cast("bigint").alias("RowCount"),
                    F.col("_q")[0].alias("P25"), F.col("_q")[1].alias("P50"),
                    F.col("_q")[2].alias("P75"))
