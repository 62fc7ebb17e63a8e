"""Purchase orders kept current while purchase lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskflow.session import join_path
from caskflow.sources.landing import clean_source
from caskflow.sources.schemas import RAW_SCHEMAS
from caskflow.streaming.keyed_log import KeyedLog
from caskflow.streaming.sales import COMPACT_EVERY, _trigger

ORDER_KEYS = ["VendorNumber", "PONumber"]


def start_order_receipts(spark: SparkSession, inbox: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Maintain per-order first order date, first and last receipt and line count.

    Each batch is reduced to its orders' dates and line counts. A later line of a known order
    can move any of them, whenever it comes; the figures of all batches are merged when they
    are read or compacted, so no state is kept while streaming."""
    reader = (spark.readStream.schema(RAW_SCHEMAS["purchase_lines"])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = clean_source("purchase_lines", reader.parquet(inbox)).select(*ORDER_KEYS, "PODate", "ReceivingDate").filter(
        F.col("VendorNumber").isNotNull() & F.col("PONumber").isNotNull()
        & F.col("PODate").isNotNull() & F.col("ReceivingDate").isNotNull())
    log = _orders_log(out_root, compact_every)

    def add(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch.groupBy(*ORDER_KEYS).agg(
            F.min("PODate").alias("PODate"), F.min("ReceivingDate").alias("FirstReceivingDate"),
            F.max("ReceivingDate").alias("LastReceivingDate"), F.count(F.lit(1)).alias("Lines")), batch_id)

    return _trigger(lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), available_now).start()


def _orders_log(out_root: str, compact_every: int | None = None) -> KeyedLog:
    return KeyedLog(join_path(out_root, "purchase_orders"), ORDER_KEYS, {
        "PODate": F.min, "FirstReceivingDate": F.min, "LastReceivingDate": F.max, "Lines": F.sum}, compact_every)


def read_order_receipts(spark: SparkSession, out_root: str) -> DataFrame:
    orders = _orders_log(out_root).read(spark)
    return orders.select(
        *ORDER_KEYS, "PODate", "FirstReceivingDate", "LastReceivingDate",
        F.datediff("LastReceivingDate", "PODate").cast("bigint").alias("LeadTimeDays"),
        F.col("Lines").cast("bigint").alias("Lines"))
