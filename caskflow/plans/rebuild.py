"""Landing and the full rebuild of the four KPI tables and the validation record.

A rebuild is a numbered run under ``<out_root>/runs`` and consists of named steps. Each step
writes its tables into the run; a step table that is complete is not made again, so a
stopped run goes on from where it stopped, and any step can be run alone. The first step
lands the cleaned sources, which all later steps read.

The last step writes the outputs, each once and in its order, and then a single marker for
the whole run. Readers take the newest run with that marker, so they always see outputs that
belong together, and a failed run leaves the earlier outputs in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.operators import (
    delivery, inventory, names, price_list, purchases, quality, rollups, sales, summary,
)
from caskflow.session import join_path
from caskflow.sources import storage
from caskflow.sources.landing import (
    SOURCE_ATTRS, SOURCE_NAMES, Sources, clean_source, load_sources, read_raw,
)

OUTPUT_TABLES = ("vendor_summary", "vendor_lead_time", "vendor_otif", "vendor_sales_monthly")
OUTPUT_ORDER = {
    "vendor_summary": summary.summary_order,
    "vendor_lead_time": lambda: [F.col("AvgLeadTimeDays").asc(), F.col("VendorNumber").asc()],
    "vendor_otif": lambda: [F.col("OTIFRatePct").desc(), F.col("VendorNumber").asc()],
    "vendor_sales_monthly": lambda: [F.col("VendorNumber").asc(), F.col("Brand").asc(),
                                     F.col("YearMonth").asc()],
}


def land_raw_sources(spark: SparkSession, data_dir: str, out_root: str,
                     fmt: str = "parquet") -> DataFrame:
    """Clean every source and land it as a new committed version of ``<out_root>/<source>``.

    Returns one row per source with the raw and the landed row counts; the landed count is
    read back from the committed table."""
    counts = []
    for name in SOURCE_NAMES:
        raw = read_raw(spark, name, join_path(data_dir, f"{name}.{fmt}"), fmt)
        root = join_path(out_root, name)
        version = (storage.latest_version(spark, root) or 0) + 1
        path = storage.write_version(clean_source(name, raw), root, version)
        counts.append((name, raw.count(), spark.read.parquet(path).count()))
    schema = T.StructType([T.StructField("source", T.StringType()),
                           T.StructField("rows_read", T.LongType()),
                           T.StructField("rows_landed", T.LongType())])
    return spark.createDataFrame(counts, schema)


def load_landed(spark: SparkSession, out_root: str) -> Sources:
    """The latest committed landed tables as Sources."""
    t = {n: storage.read_latest(spark, join_path(out_root, n)) for n in SOURCE_NAMES}
    return Sources(purchases=t["purchase_lines"], sales=t["store_sales"],
                   invoices=t["vendor_invoices"], prices=t["price_list"],
                   begin_inventory=t["begin_inventory"], end_inventory=t["end_inventory"])


class Rebuild:
    """One run of the rebuild under ``out_root``: a new one, or run ``run_id`` to resume it.

    ``out_format`` is the file format of the four output tables, parquet or csv."""

    STEPS = ("land_sources", "line_rollups", "vendor_name_map", "price_list_clean", "purchases", "sales", "freight",
             "finalize")

    def __init__(self, spark: SparkSession, src: Sources, out_root: str, run_id: int | None = None,
                 out_format: str = "parquet"):
        self.spark, self.raw, self.out_format = spark, src, out_format
        self.runs = join_path(out_root, "runs")
        self.run_id = run_id or max(storage.all_versions(spark, self.runs), default=0) + 1
        self.folder = storage.version_path(self.runs, self.run_id)

    def _done(self, table: str) -> bool:
        return storage.exists(self.spark, join_path(self.folder, table, storage.DONE))

    def _save(self, table: str, make: Callable[[], DataFrame]) -> None:
        if not self._done(table):
            make().write.mode("overwrite").parquet(join_path(self.folder, table))

    def _load(self, table: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, table))

    @property
    def src(self) -> Sources:
        """The sources as landed by this run."""
        return Sources(loader=lambda name: self._load(f"landed_{name}"))

    @property
    def sums(self) -> rollups.LineRollups:
        """The lines as summed by this run, in one pass over each source."""
        return rollups.LineRollups(*[self._load(name) for name in ("purchase_rollup", "sales_rollup", "invoice_rollup")])

    def _step_tables(self) -> dict[str, dict[str, Callable[[], DataFrame]]]:
        src = self.src
        return {
            "land_sources": {f"landed_{name}": lambda attr=attr: getattr(self.raw, attr)
                             for attr, name in SOURCE_ATTRS.items()},
            "line_rollups": {
                "purchase_rollup": lambda: rollups.purchase_line_rollup(src.purchases),
                "sales_rollup": lambda: rollups.sales_line_rollup(src.sales),
                "invoice_rollup": lambda: rollups.invoice_line_rollup(src.invoices)},
            "vendor_name_map": {"vendor_name_map": lambda: self.sums.names,
                                "name_variants": lambda: names.variants_of_counts(self.sums.name_counts)},
            "price_list_clean": {
                "price_list_clean": lambda: price_list.price_list_clean(src.prices),
                "price_list_quality": lambda: price_list.price_list_quality(src.prices)},
            "purchases": {
                "purchase_pair_totals": lambda: self.sums.purchase_pairs,
                "purchase_order_receipts": lambda: purchases.purchase_order_receipts(src.purchases)},
            "sales": {"sales_pair_totals": lambda: self.sums.sales_pairs},
            "freight": {"vendor_freight_totals": lambda: self.sums.freight},
        }

    def run_step(self, step: str) -> None:
        if step == "finalize":
            self.finalize()
            return
        for table, make in self._step_tables()[step].items():
            self._save(table, make)

    def finalize(self) -> None:
        """Write the four outputs and the validation record from the step tables, and publish
        them together."""
        src, nm = self.src, self._load("vendor_name_map")
        orders, pp = self._load("purchase_order_receipts"), self._load("purchase_pair_totals")
        avg_inv = inventory.brand_average_inventory(src.begin_inventory, src.end_inventory)
        parts = summary.SummaryParts(
            purchase_pairs=pp, sales_pairs=self._load("sales_pair_totals"), names=nm,
            prices=self._load("price_list_clean"), freight=self._load("vendor_freight_totals"),
            avg_inventory=avg_inv)
        outputs = {
            "vendor_summary": summary.build_vendor_summary(parts),
            "vendor_lead_time": delivery.vendor_lead_time(orders, nm),
            "vendor_otif": delivery.vendor_otif(orders, nm),
            "vendor_sales_monthly": sales.vendor_sales_monthly(src.sales, nm),
        }
        for table, df in outputs.items():
            if not self._done(table):
                storage.write_table(df.orderBy(*OUTPUT_ORDER[table]()), join_path(self.folder, table), self.out_format)
        if not self._done("validation_metrics"):
            written = {t: self.output(t, df.schema) for t, df in outputs.items()}
            quality.validation_metrics(
                self.sums.raw_totals, written["vendor_summary"], self._load("name_variants"), self._load("price_list_quality"),
                orders, written["vendor_lead_time"], written["vendor_otif"],
                inventory.unmatched_inventory_brands(pp, avg_inv),
            ).coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(
                join_path(self.folder, "validation_metrics"))
        storage.touch(self.spark, join_path(self.folder, storage.COMMITTED))

    def output(self, table: str, schema: T.StructType) -> DataFrame:
        return storage.read_table(self.spark, join_path(self.folder, table), schema, self.out_format)

    def run(self) -> DataFrame:
        """Run all steps that are left; one row per output table with its row count."""
        for step in self.STEPS:
            self.run_step(step)
        rows = [(t, self.output(t, T.StructType([T.StructField("VendorNumber", T.LongType())])).count()) for t in OUTPUT_TABLES]
        schema = T.StructType([T.StructField("table", T.StringType()),
                               T.StructField("rows", T.LongType())])
        return self.spark.createDataFrame(rows, schema)


def published_path(spark: SparkSession, out_root: str, table: str) -> str:
    """Folder of an output table, or of ``validation_metrics``, in the newest complete run."""
    runs = join_path(out_root, "runs")
    latest = storage.latest_version(spark, runs)
    if latest is None:
        raise FileNotFoundError(f"no complete rebuild under {out_root}")
    return join_path(storage.version_path(runs, latest), table)


def full_rebuild(spark: SparkSession, data_dir: str, out_root: str, run_id: int | None = None,
                 in_format: str = "parquet", out_format: str = "parquet") -> DataFrame:
    """Rebuild the four KPI tables and the validation record from the raw extracts, as a new
    run. Give the ``run_id`` of a stopped run to resume it."""
    return Rebuild(spark, load_sources(spark, data_dir, in_format), out_root, run_id, out_format).run()
