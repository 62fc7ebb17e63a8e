"""Keep vendor_summary current as new lines arrive, rewriting only what they change.

The state is a set of small additive rollups: purchases and sales per (vendor, brand,
Description), name counts per (vendor, name), freight per vendor, and purchase dollars per
brand. They and the summary are split into parts by vendor (the last one by brand). A batch is
reduced to the same rollups, which are added to the parts they belong to. Then the summary is
made anew for

* the parts of vendors with new lines or invoices, as a new line changes the vendor's freight
  allocation and perhaps its name, and
* the parts of vendors that supply a brand whose purchases changed, as these share its stock.

Raw lines are read once, in the batch that brings them, and all other parts stay as they are.
The price list and the stock snapshots are read whole; when their content changes, all parts
are made anew.

A batch is one version of the tables (see ``sources.parts``). A batch id at or below the
latest committed one is skipped, so a batch that is sent again never counts twice, and one
that stopped half-way is simply applied again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions.numeric import MONEY
from caskflow.operators.freight import vendor_freight_totals
from caskflow.operators.inventory import brand_average_inventory
from caskflow.operators.names import counts_of_rows, merge_name_counts, name_rows_of, pick_canonical
from caskflow.operators.price_list import price_list_clean
from caskflow.operators.purchases import (
    merge_purchase_rollups, pair_totals_from_rollup, purchase_desc_rollup,
)
from caskflow.operators.sales import merge_sales_rollups, sales_desc_rollup, sales_totals_from_rollup
from caskflow.operators.summary import SummaryParts, build_vendor_summary
from caskflow.session import checkpoint_dir
from caskflow.sources.parts import PART, PartedTables, part_of

V, B = "VendorNumber", "Brand"
#: Parts that the tables are split into.
PARTS = 128
SUMMARY, BRANDS, INPUTS = "vendor_summary", "brand_purchases", "whole_inputs"


@dataclass(frozen=True)
class Batch:
    """Cleaned new rows of the three growing tables (any may be empty)."""

    purchases: DataFrame
    sales: DataFrame
    invoices: DataFrame


def _merge_sums(key: list[str], value: str):
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy(*key).agg(F.sum(value).cast(MONEY).alias(value))

    return merge


def _widest(rollup: DataFrame) -> DataFrame:
    """Sums in the type that they keep when they are added to again."""
    return rollup.select(*[F.col(name).cast(MONEY).alias(name) if kind.startswith("decimal") else name for name, kind in rollup.dtypes])


MERGES = {
    "purchase_rollup": merge_purchase_rollups,
    "sales_rollup": merge_sales_rollups,
    "name_counts": merge_name_counts,
    "freight": _merge_sums([V], "FreightCost"),
    BRANDS: _merge_sums([B, "vendor_part"], "BrandDollars"),
}


class IncrementalSummary:
    """vendor_summary kept current under ``root`` as batches are applied. ``parts`` must stay
    the same for one root."""

    def __init__(self, root: str, parts: int = PARTS):
        self.root, self.parts = root, parts

    def _changes(self, batch: Batch) -> dict[str, DataFrame]:
        """The batch reduced to the rollups of the state."""
        rollups = {
            "purchase_rollup": purchase_desc_rollup(batch.purchases),
            "sales_rollup": sales_desc_rollup(batch.sales),
            "name_counts": counts_of_rows(name_rows_of(batch.purchases, batch.sales, batch.invoices)),
            "freight": vendor_freight_totals(batch.invoices),
        }
        changes = {name: _widest(rollup).checkpoint() for name, rollup in rollups.items()}
        with_cost = changes["purchase_rollup"].where("basis_lines > 0")
        changes[BRANDS] = (with_cost.groupBy(B, part_of(V, self.parts).alias("vendor_part"))
                           .agg(F.coalesce(F.sum("dollars"), F.lit(0)).cast(MONEY).alias("BrandDollars"))).checkpoint()
        return changes

    def _add(self, tables: PartedTables, name: str, change: DataFrame, version: int) -> set[int]:
        """Add a rollup to the parts of its table that it belongs to, and return these."""
        part = part_of(B if name == BRANDS else V, self.parts).alias(PART)
        changed = {row[0] for row in change.select(part).distinct().collect()}
        if changed:
            old = tables.read(name, changed)
            merged = change if old is None else MERGES[name](old, change)
            tables.write(name, merged.select("*", part), version)
        return changed

    def _whole_inputs(self, tables: PartedTables, prices: DataFrame, stock: DataFrame, version: int) -> bool:
        """Note a digest of the price list and the stock values; whether it is a new one."""
        digests = [frame.agg(F.coalesce(F.bit_xor(F.xxhash64(*frame.columns)), F.lit(0)).alias("digest"), F.count(F.lit(1)).alias("rows"))
                   for frame in (prices, stock)]
        new = [tuple(digest.first()) for digest in digests]
        known = tables.read(INPUTS)
        if known is not None and [tuple(row) for row in known.orderBy("place").select("digest", "rows").collect()] == new:
            return False
        rows = [(place, *digest, 0) for place, digest in enumerate(new)]
        tables.write(INPUTS, tables.spark.createDataFrame(rows, f"place int, digest long, rows long, {PART} int"), version)
        return True

    def apply(self, spark: SparkSession, batch_id: int, batch: Batch, prices: DataFrame,
              begin: DataFrame, end: DataFrame) -> bool:
        """Apply one batch; False when it was already applied."""
        checkpoint_dir(spark)
        tables = PartedTables(spark, self.root)
        if tables.version is not None and batch_id <= tables.version:
            return False
        changes = self._changes(batch)
        changed = {name: self._add(tables, name, change, batch_id) for name, change in changes.items()}
        sharing = changed.pop(BRANDS)
        affected = set().union(*changed.values())
        if sharing:
            suppliers = tables.read(BRANDS, sharing).join(changes[BRANDS].select(B).distinct(), B, "left_semi")
            affected |= {row[0] for row in suppliers.select("vendor_part").distinct().collect()}
        prices, stock = price_list_clean(prices), brand_average_inventory(begin, end)
        if self._whole_inputs(tables, prices, stock, batch_id):
            affected |= tables.parts("purchase_rollup") | tables.parts("sales_rollup")

        def state(name: str, parts: set[int] | None) -> DataFrame:
            table = tables.read(name, parts)
            return changes[name].limit(0) if table is None else table

        summary = build_vendor_summary(SummaryParts(
            purchase_pairs=pair_totals_from_rollup(state("purchase_rollup", affected)),
            sales_pairs=sales_totals_from_rollup(state("sales_rollup", affected)),
            names=pick_canonical(state("name_counts", affected)), prices=prices, freight=state("freight", affected),
            avg_inventory=stock,
            brand_dollars=state(BRANDS, None).groupBy(B).agg(F.sum("BrandDollars").alias("BrandDollars"))))
        tables.write(SUMMARY, summary.withColumn(PART, part_of(V, self.parts)), batch_id)
        tables.commit(batch_id)
        return True

    def summary(self, spark: SparkSession) -> DataFrame:
        summary = PartedTables(spark, self.root).read(SUMMARY)
        if summary is None:
            raise FileNotFoundError(f"no vendor has arrived under {self.root}")
        return summary
