"""Risk that a purchase order arrives after the service level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.functions.labels import SLA_DAYS
from caskflow.functions.scalars import scalar

V, PO, B = "VendorNumber", "PONumber", "Brand"


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(q / (F.lit(1.0) - q))


def po_late_receipt_risk(purchases: DataFrame, sla_days: int = SLA_DAYS,
                         prior_weight: float = 5.0) -> DataFrame:
    """Score every purchase order for the risk of a last receipt more than ``sla_days``
    after its order date.

    Three evidence rates come from received orders: the vendor's late share, the late share
    of the brands on the order (averaged over its lines) and the late share of orders
    placed in the same calendar month. Each is smoothed toward the overall late share with
    ``prior_weight`` pseudo-orders, and for a received order its own outcome is left out
    (leave-one-out), so scores of past orders are honest estimates. The rates are combined
    as log-odds around the overall share. Open orders (no receipt yet) get the same
    scores from all received orders. An order received before it was placed has a wrong date:
    it is no evidence, and its own outcome is unknown.
    """
    lines = purchases.filter(F.col(V).isNotNull() & F.col(PO).isNotNull()
                             & F.col("PODate").isNotNull())
    po = lines.groupBy(V, PO).agg(
        F.min("PODate").alias("PODate"), F.max("ReceivingDate").alias("_last"),
        F.count_if(F.col("ReceivingDate").isNull()).alias("_open_lines"))
    po = po.withColumn("IsOpen", (F.col("_open_lines") > 0) | F.col("_last").isNull())
    po = po.withColumn("LeadTimeDays", F.when(~F.col("IsOpen"),
                                              F.datediff("_last", "PODate")))
    po = po.withColumn("ActualLate", F.when(F.col("LeadTimeDays") >= 0, F.col("LeadTimeDays") > sla_days))
    po = po.withColumn("_n", F.col("ActualLate").isNotNull().cast("double"))
    po = po.withColumn("_yy", F.coalesce(F.col("ActualLate").cast("double"), F.lit(0.0)))
    po = po.withColumn("_month", F.month("PODate"))

    base = scalar(po.agg(F.sum("_yy") / F.greatest(F.sum("_n"), F.lit(1.0))))
    k = F.lit(prior_weight)

    def smoothed(late: Column, n: Column) -> Column:
        return (late + k * F.col("_base")) / (n + k)

    by_vendor = po.groupBy(V).agg(F.sum("_yy").alias("_vl"), F.sum("_n").alias("_vn"))
    by_month = po.groupBy("_month").agg(F.sum("_yy").alias("_ml"), F.sum("_n").alias("_mn"))
    po_brands = lines.select(V, PO, B).filter(F.col(B).isNotNull()).distinct().join(
        po.select(V, PO, "_yy", "_n"), [V, PO])
    by_brand = po_brands.groupBy(B).agg(F.sum("_yy").alias("_bl"), F.sum("_n").alias("_bn"))
    brand_rate = (po_brands.join(by_brand, B).withColumn("_base", base)
                  .withColumn("_r", smoothed(F.col("_bl") - F.col("_yy"),
                                             F.col("_bn") - F.col("_n")))
                  .groupBy(V, PO).agg(F.avg("_r").alias("BrandMixLateRate")))

    scored = (po.withColumn("_base", base).join(by_vendor, V).join(by_month, "_month")
              .join(brand_rate, [V, PO], "left")
              .withColumn("VendorLateRate", smoothed(F.col("_vl") - F.col("_yy"),
                                                     F.col("_vn") - F.col("_n")))
              .withColumn("OrderMonthLateRate", smoothed(F.col("_ml") - F.col("_yy"),
                                                         F.col("_mn") - F.col("_n")))
              .withColumn("BrandMixLateRate",
                          F.coalesce(F.col("BrandMixLateRate"), F.col("_base"))))
    b = _logit(F.col("_base"))
    z = (b + (_logit(F.col("VendorLateRate")) - b) + (_logit(F.col("BrandMixLateRate")) - b)
         + (_logit(F.col("OrderMonthLateRate")) - b))
    return scored.select(
        V, PO, "PODate", "IsOpen", F.col("LeadTimeDays").cast("bigint").alias("LeadTimeDays"),
        "ActualLate", "VendorLateRate", "BrandMixLateRate", "OrderMonthLateRate",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("RiskScore"))
