"""Next-month unit demand per brand from monthly sales history and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.scalars import scalar
from caskflow.session import checkpoint_dir

B = "Brand"


def brand_monthly_units(sales: DataFrame) -> DataFrame:
    """Units sold per (brand, month start) over dated lines; months without sales are
    absent."""
    lines = sales.filter(F.col(B).isNotNull() & F.col("SalesDate").isNotNull())
    return lines.groupBy(B, F.trunc("SalesDate", "month").alias("Month")).agg(
        F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("bigint").alias("Units"))


def _levels(sales: DataFrame, level_months: int) -> tuple[DataFrame, DataFrame, Column]:
    """Each brand's deseasonalised level, the seasonal index per calendar month, and the last
    month with sales.

    The index is a calendar month's total units over the mean monthly total of the last twelve
    months. The first month of all history is often delivered in part, so it counts only if
    it has at least half the units of the median month. A brand's level is the mean of its deseasonalised units
    over the last ``level_months`` months, a month without sales counting 0. It is a sum over
    the brand's own months divided by the window length, so no month is filled in.

    The brand-month units are checkpointed once; the index has 12 rows at most, which lets
    it be broadcast."""
    checkpoint_dir(sales.sparkSession)
    units = brand_monthly_units(sales).checkpoint()
    last = scalar(units.agg(F.max("Month")))
    year = (units.where(F.col("Month") > F.add_months(last, -12)).groupBy("Month").agg(F.sum("Units").alias("_total")))
    whole = (F.col("Month") > scalar(units.agg(F.min("Month")))) | (2 * F.col("_total") >= scalar(year.agg(F.median("_total"))))
    year = year.where(whole)
    mean_total = scalar(year.agg(F.avg("_total")))
    cal = year.select(F.month("Month").alias("_cal"), F.when(mean_total != 0, F.col("_total") / mean_total).alias("_index"))
    idx = F.coalesce(F.col("_index"), F.lit(1.0))
    in_window = F.col("Month") >= F.add_months(last, 1 - level_months)
    deseason = F.when(idx > 0, F.col("Units").cast("double") / idx).otherwise(F.lit(0.0))
    per_brand = (units.join(F.broadcast(cal), F.month("Month") == F.col("_cal"), "left")
                 .groupBy(B).agg(
                     (F.coalesce(F.sum(F.when(in_window, deseason)), F.lit(0.0))
                      / F.lit(float(level_months))).alias("Level"),
                     F.coalesce(F.sum(F.when(in_window, F.col("Units"))), F.lit(0))
                     .cast("bigint").alias("RecentUnits"),
                     F.count(F.lit(1)).alias("HistoryMonths"),
                     F.max("Month").alias("LastSaleMonth")))
    return per_brand, cal, last


def brand_demand_forecast(sales: DataFrame, level_months: int = 3) -> DataFrame:
    """Forecast units per brand for the month after the last month with sales: the brand's
    level times the seasonal index of that month (1 when it was never seen)."""
    per_brand, cal, last = _levels(sales, level_months)
    forecast_month = F.add_months(last, 1)
    target_index = F.coalesce(
        scalar(cal.filter(F.col("_cal") == F.month(forecast_month)).select("_index")),
        F.lit(1.0))
    return per_brand.select(
        B, F.date_format(forecast_month, "yyyy-MM").alias("ForecastMonth"),
        F.col("HistoryMonths").cast("bigint").alias("HistoryMonths"),
        F.date_format("LastSaleMonth", "yyyy-MM").alias("LastSaleMonth"),
        "RecentUnits", "Level", target_index.alias("SeasonalIndex"),
        (F.col("Level") * target_index).alias("ForecastUnits"))


def purchase_order_calendar(sales: DataFrame, end_inventory: DataFrame, level_months: int = 3) -> DataFrame:
    """Per brand and each of the next twelve months: expected units, the part that the stock
    on hand does not cover, and the day to order by, the 15th of the month before.

    Stock serves the earliest months first, so a month's uncovered part is what running
    demand exceeds the stock by, up to the month's own demand."""
    per_brand, cal, last = _levels(sales, level_months)
    months = F.explode(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda n: F.add_months(F.col("_last"), n)))
    stock = end_inventory.groupBy(B).agg(F.sum(F.greatest(F.coalesce("onHand", F.lit(0)), F.lit(0))).alias("_stock"))
    demand = (per_brand.withColumn("_last", last).select(B, "Level", months.alias("_month"))
              .join(F.broadcast(cal), F.month("_month") == F.col("_cal"), "left")
              .withColumn("ExpectedUnits", F.coalesce(F.col("Level") * F.coalesce("_index", F.lit(1.0)), F.lit(0.0)))
              .join(stock, B, "left"))
    running = F.sum("ExpectedUnits").over(Window.partitionBy(B).orderBy("_month"))
    short = running - F.coalesce("_stock", F.lit(0))
    return demand.withColumn("_short", short).select(
        B, F.date_format("_month", "yyyy-MM").alias("DemandMonth"), "ExpectedUnits",
        F.greatest(F.lit(0.0), F.least("ExpectedUnits", "_short")).alias("OrderUnits"),
        F.date_add(F.add_months("_month", -1), 14).alias("OrderBy"))
