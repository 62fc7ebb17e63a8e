"""Purchase activity of any span of months from small stored summaries.

Each order day has one summary: its dollars, and two HyperLogLog sketches that stand for the
sets of vendors and orders of the day. Sketches of several days can be united, and a vendor or
order that occurs in all of them still counts once, so any span is answered without the
purchase lines. New lines change only the summaries of their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY
from caskflow.operators.trends import PO, V, _priced_dated
from caskflow.session import checkpoint_dir
from caskflow.sources.parts import PART, PartedTables

#: Logarithm of a sketch's size. Estimates are off by 0.4 percent as a rule (one standard
#: deviation); for a day with few orders a sketch has a few bytes, at most 64 KB.
SKETCH_SIZE = 16
DAYS = "activity"


def daily_activity(purchases: DataFrame) -> DataFrame:
    """One summary per order day of the lines with an order date and a price above 0."""
    return _priced_dated(purchases).groupBy("PODate").agg(
        F.coalesce(F.sum("Dollars"), F.lit(0)).cast(MONEY).alias("dollars"),
        F.hll_sketch_agg(V, F.lit(SKETCH_SIZE)).alias("vendors"), F.hll_sketch_agg(PO, F.lit(SKETCH_SIZE)).alias("orders"))


def _united(days: DataFrame, key) -> DataFrame:
    return days.groupBy(key).agg(F.sum("dollars").cast(MONEY).alias("dollars"), F.hll_union_agg("vendors").alias("vendors"),
                                 F.hll_union_agg("orders").alias("orders"))


class ActivityStore:
    """The summaries of all order days under ``root``, kept by month."""

    def __init__(self, root: str):
        self.root = root

    def add(self, purchases: DataFrame, batch_id: int) -> bool:
        """Add new purchase lines; False if a batch with this or a later id was added before."""
        checkpoint_dir(purchases.sparkSession)
        tables = PartedTables(purchases.sparkSession, self.root)
        if tables.version is not None and batch_id <= tables.version:
            return False
        new = daily_activity(purchases).checkpoint()
        month = F.date_format("PODate", "yyyyMM").cast("int").alias(PART)
        months = {row[0] for row in new.select(month).distinct().collect()}
        if months:
            old = tables.read(DAYS, months)
            days = new if old is None else _united(old.unionByName(new), "PODate")
            tables.write(DAYS, days.select("*", month), batch_id)
        tables.commit(batch_id)
        return True

    def days(self, spark: SparkSession) -> DataFrame:
        days = PartedTables(spark, self.root).read(DAYS)
        if days is None:
            return spark.createDataFrame([], "PODate date, dollars decimal(38,2), vendors binary, orders binary")
        return days


def period_activity(days: DataFrame) -> DataFrame:
    """Dollars, vendors and orders of every span between two months that have lines.

    A span grows from its first month on: each month's summary is added to the span that
    ended the month before, so the work is one step per span."""
    months = _united(days.withColumn("ToMonth", F.date_format("PODate", "yyyy-MM")), "ToMonth")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    firsts = F.collect_list("ToMonth").over(Window.orderBy("ToMonth").rowsBetween(*so_far))
    span = Window.partitionBy("FromMonth").orderBy("ToMonth").rowsBetween(*so_far)
    return months.withColumn("firsts", firsts).withColumn("FromMonth", F.explode("firsts")).select(
        "FromMonth", "ToMonth", F.sum("dollars").over(span).cast(MONEY).alias("PurchaseDollars"),
        F.hll_sketch_estimate(F.hll_union_agg("vendors").over(span)).alias("ActiveVendors"),
        F.hll_sketch_estimate(F.hll_union_agg("orders").over(span)).alias("TotalPOs"))
