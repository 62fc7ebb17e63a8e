"""Stock over time: the yearly roll-forward and sales costed from the oldest stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY
from caskflow.sources.landing import Sources

B = "Brand"
PERIOD = (date(2024, 1, 1), date(2024, 12, 31))


def stock_roll_forward(src: Sources, period: tuple[date, date] = PERIOD) -> DataFrame:
    """Per store and brand: opening units, receipts and sales of the period, and how far the
    closing count is from what they leave.

    The four sources are stacked as signed columns and summed once, so a row appears for
    every store and brand that any of them names."""
    columns = ("OpeningUnits", "ReceivedUnits", "SoldUnits", "CountedUnits")

    def part(df: DataFrame, units: str, target: str) -> DataFrame:
        return df.select("Store", B, *[(F.coalesce(units, F.lit(0)) if c == target else F.lit(0)).cast("bigint").alias(c)
                                       for c in columns])

    parts = [part(src.begin_inventory, "onHand", "OpeningUnits"), part(src.end_inventory, "onHand", "CountedUnits"),
             part(src.purchases.where(F.col("ReceivingDate").between(*period)), "Quantity", "ReceivedUnits"),
             part(src.sales.where(F.col("SalesDate").between(*period)), "SalesQuantity", "SoldUnits")]
    stacked = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    expected = F.col("OpeningUnits") + F.col("ReceivedUnits") - F.col("SoldUnits")
    return (stacked.groupBy("Store", B).agg(*[F.sum(c).alias(c) for c in columns])
            .select("Store", B, "OpeningUnits", "ReceivedUnits", "SoldUnits", expected.alias("ExpectedUnits"),
                    "CountedUnits", (F.col("CountedUnits") - expected).alias("VarianceUnits")))


def period_matched_profit(src: Sources, opening_day: date = PERIOD[0]) -> DataFrame:
    """Per brand and month, sales against the cost of the oldest units not yet sold.

    Supply is a line of units: opening stock first, then each day's receipts. A supply row
    says where its units start on that line and what each costs; a sale month covers the
    units between two points. The cost up to a point is that of all earlier supply plus the
    part taken of the supply it falls in, which a running maximum over both kinds of rows
    finds. All of this works on at most one row per brand and day."""
    price = (src.prices.where("PurchasePrice > 0").groupBy(B).agg(F.min("PurchasePrice").cast("double").alias("Price")))
    opening = (src.begin_inventory.where("onHand > 0").groupBy(B).agg(F.sum("onHand").alias("Units"))
               .join(price, B, "left").select(B, F.lit(None).cast("date").alias("Day"), "Units", "Price"))
    quantity = F.col("Quantity").cast("decimal(38,0)")
    receipts = (src.purchases.where((F.col("ReceivingDate") >= opening_day) & (F.col("Quantity") > 0) & (F.col("PurchasePrice") > 0))
                .groupBy(B, F.col("ReceivingDate").alias("Day"))
                .agg(F.sum("Quantity").alias("Units"),
                     (F.sum(quantity * F.col("PurchasePrice")).cast("double") / F.sum("Quantity")).alias("Price")))
    by_day = Window.partitionBy(B).orderBy(F.col("Day").asc_nulls_first())
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    unpriced = F.when(F.col("Price").isNull(), F.col("Units")).otherwise(0)
    supply = opening.union(receipts).select(
        B, "Units", "Price", F.coalesce(F.sum("Units").over(before), F.lit(0)).alias("Place"),
        F.coalesce(F.sum(F.col("Units") * F.coalesce("Price", F.lit(0.0))).over(before), F.lit(0.0)).alias("CostBefore"),
        F.coalesce(F.sum(unpriced).over(before), F.lit(0)).alias("UncostedBefore"))
    after = (supply.groupBy(B).agg(
        F.max(F.col("Place") + F.col("Units")).alias("Place"), F.lit(None).cast("double").alias("Price"),
        F.max(F.struct("Place", (F.col("CostBefore") + F.col("Units") * F.coalesce("Price", F.lit(0.0))).alias("c"),
                       (F.col("UncostedBefore") + F.when(F.col("Price").isNull(), F.col("Units")).otherwise(0)).alias("u"))).alias("last"))
        .select(B, "Price", "Place", F.col("last.c").alias("CostBefore"), F.col("last.u").alias("UncostedBefore")))
    line = supply.select(B, "Price", "Place", "CostBefore", "UncostedBefore").union(after)

    months = (src.sales.where((F.col("SalesDate") >= opening_day) & (F.col("SalesQuantity") > 0))
              .groupBy(B, F.date_format("SalesDate", "yyyy-MM").alias("YearMonth"))
              .agg(F.sum("SalesQuantity").alias("UnitsSold"), F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast(MONEY).alias("SalesDollars"))
              .withColumn("Place", F.sum("UnitsSold").over(Window.partitionBy(B).orderBy("YearMonth"))))
    start = F.struct("Place", "Price", "CostBefore", "UncostedBefore")
    points = (months.select(B, "Place", "YearMonth", "UnitsSold", "SalesDollars", F.lit(None).cast(
        "struct<Place:bigint,Price:double,CostBefore:double,UncostedBefore:bigint>").alias("start"))
        .union(line.select(B, "Place", F.lit(None), F.lit(None), F.lit(None), start)))
    along = Window.partitionBy(B).orderBy("Place", F.col("start").isNull())
    found = points.withColumn("start", F.last("start", ignorenulls=True).over(along)).where(F.col("YearMonth").isNotNull())
    taken = F.col("Place") - F.coalesce(F.col("start.Place"), F.lit(0))
    reached = found.select(
        B, "YearMonth", "UnitsSold", "SalesDollars",
        (F.coalesce("start.CostBefore", F.lit(0.0)) + taken * F.coalesce("start.Price", F.lit(0.0))).alias("Cost"),
        (F.coalesce("start.UncostedBefore", F.lit(0)) + F.when(F.col("start.Price").isNull(), taken).otherwise(0)).alias("Uncosted"))
    by_month = Window.partitionBy(B).orderBy("YearMonth")
    cost = F.col("Cost") - F.lag("Cost", 1, 0.0).over(by_month)
    uncosted = (F.col("Uncosted") - F.lag("Uncosted", 1, 0).over(by_month)).cast("bigint")
    return (reached.withColumns({"UncostedUnits": uncosted, "CostOfSales": cost})
            .withColumn("CostOfSales", F.when(F.col("UncostedUnits") == F.col("UnitsSold"), 0.0).otherwise(F.col("CostOfSales")))
            .select(B, "YearMonth", "UnitsSold", "SalesDollars", "UncostedUnits", "CostOfSales",
                    F.when(F.col("UncostedUnits") == 0, F.col("SalesDollars").cast("double") - F.col("CostOfSales")).alias("GrossProfit")))
