"""Vendor lead times at past days, with orders that were still open on them.

A median over received orders alone flatters a vendor whose slow orders are still on their
way. An open order is known to take at least as long as it has waited so far. The survival
estimate of Kaplan and Meier uses both: of the orders that took or waited k days or more, the
share received after exactly k days is taken off, day by day, and the median is the day when
half or less is left. Without open orders it is the plain lower median.
"""

from __future__ import annotations

import calendar
import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

V, PO = "VendorNumber", "PONumber"


def _median_days(table: pa.Table) -> pa.Table:
    """One vendor and day from its counts per number of days. The share left is a fraction of
    whole numbers, so a vendor with exactly one half left is never missed by rounding."""
    table = table.sort_by("Days")
    days, received, known = (table[name].to_pylist() for name in ("Days", "Received", "Known"))
    left, whole, at_risk, median = 1, 1, sum(known), None
    for day, done, count in zip(days, received, known):
        if done:
            left, whole = left * (at_risk - done), whole * at_risk
            if 2 * left <= whole:
                median = day
                break
        at_risk -= count
    orders = sum(known)
    return table.slice(0, 1).select(["AsOf", V]).append_column("Orders", pa.array([orders])).append_column(
        "OpenOrders", pa.array([orders - sum(received)])).append_column("MedianLeadDays", pa.array([median], pa.int64()))


def lead_time_with_open_orders(purchases: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day of ``days`` (AsOf) and vendor with orders placed by then: orders, those still
    open, and the median lead time in days, null if fewer than half are known to have arrived.

    An order runs from its earliest order date to its latest receipt. Orders without an order
    date, or received before it, are left out. Orders are first counted per vendor, order
    date and receipt date, so what follows grows with the days and not with the orders, and a
    vendor's counts fit into one task however many orders it has.
    """
    orders = (purchases.where(F.col(V).isNotNull() & F.col(PO).isNotNull()).groupBy(V, PO)
              .agg(F.min("PODate").alias("OrderDate"), F.max("ReceivingDate").alias("Receipt"))
              .where("OrderDate IS NOT NULL AND (Receipt IS NULL OR Receipt >= OrderDate)")
              .groupBy(V, "OrderDate", "Receipt").agg(F.count(F.lit(1)).alias("orders")))
    received = F.coalesce(F.col("Receipt") <= F.col("AsOf"), F.lit(False))
    known = (orders.withColumn("AsOf", F.explode(F.array(*map(F.lit, days)))).where("OrderDate <= AsOf")
             .groupBy("AsOf", V, F.datediff(F.when(received, F.col("Receipt")).otherwise(F.col("AsOf")), "OrderDate").alias("Days"))
             .agg(F.sum(F.when(received, F.col("orders")).otherwise(0)).alias("Received"), F.sum("orders").alias("Known")))
    return known.groupBy("AsOf", V).applyInArrow(
        _median_days, f"AsOf date, {V} long, Orders long, OpenOrders long, MedianLeadDays long")


def month_ends(year: int) -> list[dt.date]:
    return [dt.date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)]
