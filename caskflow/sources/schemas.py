"""Fixed schemas of the raw extracts, bound to the files by column name."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "store_sales": _schema(
        ("InventoryId", _S), ("Store", _L), ("Brand", _L), ("Description", _S), ("Size", _S),
        ("SalesQuantity", _L), ("SalesDollars", _M), ("SalesPrice", _M), ("SalesDate", _S),
        ("Volume", _S), ("Classification", _L), ("ExciseTax", _M), ("VendorNo", _L),
        ("VendorName", _S), ("LoadedAt", _TS)),
    "purchase_lines": _schema(
        ("InventoryId", _S), ("Store", _L), ("Brand", _L), ("Description", _S), ("Size", _S),
        ("VendorNumber", _L), ("VendorName", _S), ("PONumber", _L), ("PODate", _S),
        ("ReceivingDate", _S), ("InvoiceDate", _S), ("PayDate", _S), ("PurchasePrice", _M),
        ("Quantity", _L), ("Dollars", _M), ("Classification", _L), ("LoadedAt", _TS)),
    "vendor_invoices": _schema(
        ("VendorNumber", _L), ("VendorName", _S), ("InvoiceDate", _S), ("PONumber", _L),
        ("PODate", _S), ("PayDate", _S), ("Quantity", _L), ("Dollars", _M), ("Freight", _M),
        ("Approval", _S)),
    "price_list": _schema(
        ("Brand", _L), ("Description", _S), ("Price", _M), ("Size", _S), ("Volume", _S),
        ("Classification", _L), ("PurchasePrice", _M), ("VendorNumber", _L),
        ("VendorName", _S)),
    "begin_inventory": _schema(
        ("InventoryId", _S), ("Store", _L), ("City", _S), ("Brand", _L), ("Description", _S),
        ("Size", _S), ("onHand", _L), ("Price", _M), ("startDate", _S)),
    "end_inventory": _schema(
        ("InventoryId", _S), ("Store", _L), ("City", _S), ("Brand", _L), ("Description", _S),
        ("Size", _S), ("onHand", _L), ("Price", _M), ("endDate", _S)),
}

# Text columns that are trimmed (and blank-to-null) when landed.
TEXT_COLUMNS = {"InventoryId", "Description", "Size", "VendorName", "City", "Approval"}
# Text dates that become DateType when landed.
DATE_COLUMNS = {"PODate", "ReceivingDate", "InvoiceDate", "PayDate", "SalesDate",
                "startDate", "endDate"}
# store_sales spells the vendor key VendorNo; it is VendorNumber once landed.
RENAMES = {"VendorNo": "VendorNumber"}
