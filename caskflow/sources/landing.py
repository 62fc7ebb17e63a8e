"""Read the raw extracts by column name and clean them into typed tables.

Cleaning is the one definition every other job relies on: text is stripped of surrounding
Unicode whitespace with blanks as null, text dates become dates only when they are valid
``yyyy-MM-dd``, Volume becomes a decimal (null when not a number) and store_sales.VendorNo
is renamed VendorNumber. No row is dropped, merged or deduplicated.

Cleaning is a single projection, so Catalyst drops the expressions of columns a query
does not use and pushes the query's filters and column list into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions.cleaning import (
    clean_text, clean_text_sql, parse_iso_date_sql, to_volume_sql,
)
from caskflow.session import join_path
from caskflow.sources.csv_files import read_csv
from caskflow.sources.schemas import DATE_COLUMNS, RAW_SCHEMAS, RENAMES, TEXT_COLUMNS

SOURCE_NAMES = tuple(RAW_SCHEMAS)


def read_raw(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw extract and bind its declared columns by name.

    Parquet is read with the fixed schema, which Spark resolves by column name (extra
    columns are ignored, missing ones read as null). A header CSV is read as text and its
    columns are picked by header name, then cast. Large files are read by many tasks.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = read_csv(spark, path)
        present = set(raw.columns)
        cols = []
        for field in schema.fields:
            c = F.col(f"`{field.name}`") if field.name in present else F.lit(None)
            if field.dataType.typeName() in ("long",):
                # '12.0' is a valid key in a CSV; go through decimal before bigint.
                c = clean_text(c).try_cast("decimal(38,6)").try_cast("bigint")
            elif field.dataType.typeName() == "decimal":
                c = clean_text(c).try_cast(field.dataType)
            elif field.dataType.typeName() == "timestamp":
                c = clean_text(c).try_cast("timestamp")
            cols.append(c.alias(field.name))
        return raw.select(*cols)
    raise ValueError(f"unsupported source format: {fmt}")


def clean_source(name: str, raw: DataFrame) -> DataFrame:
    """Apply the landing rules to one raw extract; one output row per input row.

    The projection is passed as SQL expression text in one call, which keeps building a
    job's plan cheap; the expressions are the same as clean_text, parse_iso_date and
    to_volume."""
    exprs = []
    for field in RAW_SCHEMAS[name].fields:
        if field.name in TEXT_COLUMNS:
            e = clean_text_sql(field.name)
        elif field.name in DATE_COLUMNS:
            e = parse_iso_date_sql(field.name)
        elif field.name == "Volume":
            e = to_volume_sql(field.name)
        else:
            e = f"`{field.name}`"
        exprs.append(f"{e} AS `{RENAMES.get(field.name, field.name)}`")
    return raw.selectExpr(*exprs)


# Attribute names of Sources and the source each one holds.
SOURCE_ATTRS = {
    "purchases": "purchase_lines", "sales": "store_sales", "invoices": "vendor_invoices",
    "prices": "price_list", "begin_inventory": "begin_inventory",
    "end_inventory": "end_inventory",
}


class Sources:
    """The six cleaned sources, as lazy DataFrames.

    Either give the DataFrames directly, or a ``loader(source_name)`` that builds one; a
    loaded source is built on first use only, so a job that reads one table does not pay
    for planning the other five."""

    def __init__(self, purchases: DataFrame | None = None, sales: DataFrame | None = None,
                 invoices: DataFrame | None = None, prices: DataFrame | None = None,
                 begin_inventory: DataFrame | None = None,
                 end_inventory: DataFrame | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        given = dict(purchases=purchases, sales=sales, invoices=invoices, prices=prices,
                     begin_inventory=begin_inventory, end_inventory=end_inventory)
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader

    def _get(self, attr: str) -> DataFrame:
        if attr not in self._frames:
            if self._loader is None:
                raise AttributeError(f"source {attr} was not given")
            self._frames[attr] = self._loader(SOURCE_ATTRS[attr])
        return self._frames[attr]

    purchases = property(lambda self: self._get("purchases"))
    sales = property(lambda self: self._get("sales"))
    invoices = property(lambda self: self._get("invoices"))
    prices = property(lambda self: self._get("prices"))
    begin_inventory = property(lambda self: self._get("begin_inventory"))
    end_inventory = property(lambda self: self._get("end_inventory"))

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(attr) for attr, name in SOURCE_ATTRS.items()}


def source_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return join_path(data_dir, f"{name}.{fmt}")


def load_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Sources:
    """Cleaned views of the six extracts found as ``<data_dir>/<name>.<fmt>``, each built
    when first used."""
    return Sources(loader=lambda n: clean_source(
        n, read_raw(spark, n, source_path(data_dir, n, fmt), fmt)))


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Clean raw DataFrames given by source name (e.g. batches of a stream)."""
    t = {n: clean_source(n, frames[n]) for n in SOURCE_NAMES}
    return Sources(purchases=t["purchase_lines"], sales=t["store_sales"],
                   invoices=t["vendor_invoices"], prices=t["price_list"],
                   begin_inventory=t["begin_inventory"], end_inventory=t["end_inventory"])
