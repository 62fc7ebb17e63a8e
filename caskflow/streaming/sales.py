"""Streaming jobs over arriving store_sales files: landing with quarantine, and the
monthly vendor-brand sales table kept current, late lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.operators.sales import monthly_pair_sales
from caskflow.session import join_path
from caskflow.sources.landing import clean_source
from caskflow.sources.schemas import RAW_SCHEMAS
from caskflow.streaming.keyed_log import KeyedLog, first_failed_rule

MONTH_KEYS = ["VendorNumber", "Brand", "YearMonth"]
# Batches between compactions of a stored keyed table.
COMPACT_EVERY = 16


def read_sales_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Raw sale lines from the files arriving in ``inbox``."""
    reader = (spark.readStream.schema(RAW_SCHEMAS["store_sales"])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# Landing with quarantine -----------------------------------------------------------------

def sales_rules() -> list:
    """Validity rules of a landed sale line, in the order they are reported."""
    return [
        ("missing_vendor_number", F.col("VendorNumber").isNotNull()),
        ("missing_brand", F.col("Brand").isNotNull()),
        ("missing_or_invalid_sales_date", F.col("SalesDate").isNotNull()),
    ]


def start_sales_landing(spark: SparkSession, inbox: str, out_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append valid cleaned lines to ``<out_root>/landed`` and the rest, with the first rule
    they fail, to ``<out_root>/quarantine``. Late lines are accepted like any other.

    Lines are cleaned inside the batch: each of the two writes then checks the rules first and
    cleans the text of its own lines only."""
    lines = read_sales_stream(spark, inbox, max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        checked = clean_source("store_sales", batch).withColumn("FailedRule", first_failed_rule(sales_rules()))
        good = checked.filter(F.col("FailedRule").isNull()).drop("FailedRule")
        bad = checked.filter(F.col("FailedRule").isNotNull())
        good.write.mode("overwrite").parquet(join_path(out_root, "landed", f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(join_path(out_root, "quarantine",
                                                      f"batch={batch_id}"))

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def landing_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows landed and quarantined so far."""
    landed = spark.read.parquet(join_path(out_root, "landed"))
    quarantined = spark.read.parquet(join_path(out_root, "quarantine"))
    return (landed.select(F.lit("landed").alias("outcome"))
            .unionByName(quarantined.select(F.lit("quarantined").alias("outcome")))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")))


# Monthly vendor-brand sales ----------------------------------------------------------------

def start_sales_monthly(spark: SparkSession, inbox: str, out_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep units and dollars per (vendor, brand, sale month) current.

    Each batch is reduced to its own sums per month key; these are added up when the table is
    read or compacted, so no state is kept while streaming. A late line adds to its own sale
    month, however old. Every ``compact_every`` batches the stored table is compacted into one
    snapshot, so reads stay bounded.

    A batch holds all columns of the stream, so those that the sums need are picked before it."""
    lines = clean_source("store_sales", read_sales_stream(spark, inbox, max_files_per_trigger)).select(
        "VendorNumber", "Brand", "SalesDate", "SalesQuantity", "SalesDollars").filter(
        F.col("VendorNumber").isNotNull() & F.col("Brand").isNotNull()
        & F.col("SalesDate").isNotNull())
    log = _monthly_log(out_root, compact_every)

    def add(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(monthly_pair_sales(batch), batch_id)

    return _trigger(lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), available_now).start()


def _monthly_log(out_root: str, compact_every: int | None = None) -> KeyedLog:
    return KeyedLog(join_path(out_root, "vendor_sales_monthly"), MONTH_KEYS,
                    {"MonthlyQuantity": F.sum, "MonthlyDollars": F.sum}, compact_every)


def read_sales_monthly(spark: SparkSession, out_root: str) -> DataFrame:
    return _monthly_log(out_root).read(spark)
