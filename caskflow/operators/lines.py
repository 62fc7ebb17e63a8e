"""Line-level data-quality listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

V, PO, N = "VendorNumber", "PONumber", "VendorName"


def negative_lead_time_lines(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The n purchase lines received the most days before their order date.

    A top-n over lines: Spark keeps n rows per task and merges them, so no task ever
    holds more than n rows per input partition."""
    lead = F.datediff("ReceivingDate", "PODate").cast("bigint")
    lines = (purchases.filter(F.col("PODate").isNotNull() & F.col("ReceivingDate").isNotNull()
                              & (F.col("ReceivingDate") < F.col("PODate")))
             .select(V, N, PO, "PODate", "ReceivingDate", lead.alias("LeadTimeDays")))
    return lines.orderBy(F.col("LeadTimeDays").asc(), F.col(V).asc_nulls_last(),
                         F.col(PO).asc_nulls_last(), F.col(N).asc_nulls_last()).limit(n)
