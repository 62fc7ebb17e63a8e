"""Streaming jobs and the keyed update log, on small arrival files built here.

The sale and purchase lines are made up for the test; they include a late line for an old
month, a line without a brand, an impossible date, a repeated line and keys that change in
several batches.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from builders import raw_frame
from caskflow.session import join_path
from caskflow.streaming import sales
from caskflow.streaming.keyed_log import KeyedLog
from caskflow.streaming.orders import read_order_receipts, start_order_receipts
from caskflow.streaming.sales import read_sales_monthly, start_sales_monthly

LOADED = dt.datetime(2024, 6, 1)


def _sale(vendor, brand, date, qty, dollars):
    return {"InventoryId": "1_X_1", "Store": 1, "Brand": brand, "Description": "d",
            "Size": "750mL", "SalesQuantity": qty, "SalesDollars": Decimal(dollars),
            "SalesPrice": Decimal("1.00"), "SalesDate": date, "VendorNo": vendor,
            "VendorName": " V ", "LoadedAt": LOADED}


def _line(vendor, po, po_date, received):
    return {"InventoryId": "1_X_1", "Store": 1, "Brand": 7, "VendorNumber": vendor,
            "VendorName": "V", "PONumber": po, "PODate": po_date, "ReceivingDate": received,
            "PurchasePrice": Decimal("2.00"), "Quantity": 1, "Dollars": Decimal("2.00"),
            "LoadedAt": LOADED}


SALE_ARRIVALS = [
    [_sale(1, 10, "2024-01-05", 2, "4.00"), _sale(1, 11, "2024-01-06", 1, "3.50"),
     _sale(2, 10, "2024-01-07", 5, "9.99")],
    [_sale(1, 10, "2024-01-20", 3, "6.00"), _sale(1, 10, "2024-02-01", 1, "2.00"),
     _sale(1, None, "2024-02-02", 9, "9.00")],
    [_sale(2, 10, "2024-02-03", 4, "8.00"), _sale(2, 10, "2024-02-03", 4, "8.00"),
     _sale(3, 12, "2024-13-01", 1, "1.00")],
    [_sale(1, 10, "2023-12-31", 7, "14.00"), _sale(3, 12, "2024-02-10", 0, "0.00")],
    [_sale(1, 11, "2024-01-30", 2, "7.00"), _sale(2, 10, "2024-01-08", 1, "1.99")],
]

LINE_ARRIVALS = [
    [_line(1, 100, "2024-01-01", "2024-01-09"), _line(1, 101, "2024-01-02", "2024-01-05")],
    [_line(1, 100, "2024-01-01", "2024-01-15"), _line(2, 100, "2024-01-03", "2024-01-04")],
    [_line(1, 101, "2023-12-30", "2024-01-03"), _line(1, 102, "2024-01-04", None)],
    [_line(2, 100, "2024-01-03", "2024-01-04"), _line(1, 102, "2024-01-04", "2024-01-20")],
    [_line(1, 100, "2024-01-01", "2024-01-12")],
]


def _deliver(spark, table, arrivals, inbox, start, stop):
    for i in range(start, stop):
        (raw_frame(spark, table, arrivals[i]).coalesce(1).write.mode("overwrite")
         .parquet(join_path(inbox, f"arrival={i:04d}")))


def _run_twice(spark, table, arrivals, start_job, work, **kw):
    inbox, out, ckpt = (join_path(work, "inbox"), join_path(work, "out"),
                        join_path(work, "ckpt"))
    _deliver(spark, table, arrivals, inbox, 0, 2)
    start_job(spark, inbox, out, ckpt, max_files_per_trigger=1, **kw).awaitTermination()
    _deliver(spark, table, arrivals, inbox, 2, len(arrivals))
    start_job(spark, inbox, out, ckpt, max_files_per_trigger=1, **kw).awaitTermination()
    return out


def _expected_monthly():
    q, d = defaultdict(int), defaultdict(Decimal)
    for batch in SALE_ARRIVALS:
        for r in batch:
            try:
                day = dt.date.fromisoformat(r["SalesDate"])
            except ValueError:
                continue
            if r["Brand"] is None:
                continue
            key = (r["VendorNo"], r["Brand"], day.strftime("%Y-%m"))
            q[key] += r["SalesQuantity"]
            d[key] += r["SalesDollars"]
    return {k: (q[k], d[k]) for k in q}


def test_sales_monthly_stream_with_restart_and_compaction(spark, tmp_path):
    out = _run_twice(spark, "store_sales", SALE_ARRIVALS, start_sales_monthly, str(tmp_path),
                     compact_every=2)
    got = {(r.VendorNumber, r.Brand, r.YearMonth): (r.MonthlyQuantity, r.MonthlyDollars)
           for r in read_sales_monthly(spark, out).collect()}
    assert got == _expected_monthly()
    assert (tmp_path / "out" / "vendor_sales_monthly" / "snapshots" / "upto=4").is_dir()


def test_monthly_batches_hold_only_the_columns_of_the_sums(spark, tmp_path, monkeypatch):
    columns, sums = set(), sales.monthly_pair_sales
    monkeypatch.setattr(sales, "monthly_pair_sales", lambda batch: columns.update(batch.columns) or sums(batch))
    _run_twice(spark, "store_sales", SALE_ARRIVALS, start_sales_monthly, str(tmp_path))
    assert columns == {"VendorNumber", "Brand", "SalesDate", "SalesQuantity", "SalesDollars"}


def test_landing_cleans_lines_after_its_rules_have_sorted_them(spark, tmp_path, monkeypatch):
    streams, clean = [], sales.clean_source
    monkeypatch.setattr(sales, "clean_source", lambda name, raw: streams.append(raw.isStreaming) or clean(name, raw))
    out = _run_twice(spark, "store_sales", SALE_ARRIVALS, sales.start_sales_landing, str(tmp_path))
    assert streams and not any(streams)
    assert {r.outcome: r.rows for r in sales.landing_outcomes(spark, out).collect()} == {"landed": 11, "quarantined": 2}
    assert {r.VendorName for r in spark.read.parquet(join_path(out, "landed")).collect()} == {"V"}


def test_order_receipts_stream_moves_dates_across_batches(spark, tmp_path):
    out = _run_twice(spark, "purchase_lines", LINE_ARRIVALS, start_order_receipts,
                     str(tmp_path), compact_every=2)
    got = {(r.VendorNumber, r.PONumber): (str(r.PODate), str(r.LastReceivingDate),
                                          r.LeadTimeDays, r.Lines)
           for r in read_order_receipts(spark, out).collect()}
    assert got == {
        (1, 100): ("2024-01-01", "2024-01-15", 14, 3),
        (1, 101): ("2023-12-30", "2024-01-05", 6, 2),
        (1, 102): ("2024-01-04", "2024-01-20", 16, 1),
        (2, 100): ("2024-01-03", "2024-01-04", 1, 2),
    }


def _log_batches(spark):
    """Changed keys per batch; key (1, 'a') changes in every batch, (2, 'b') once."""
    rows = [
        [(1, "a", 10), (2, "b", 20)],
        [(1, "a", 11), (3, None, 30)],
        [(1, "a", 12)],
        [(1, "a", 13), (4, "d", 40)],
        [(3, None, 31)],
    ]
    return [spark.createDataFrame(r, "k long, s string, v long") for r in rows]


def test_compacted_log_reads_like_the_full_log(spark, tmp_path):
    plain = KeyedLog(str(tmp_path / "plain"), ["k", "s"], {"v": F.max})
    packed = KeyedLog(str(tmp_path / "packed"), ["k", "s"], {"v": F.max}, compact_every=2)
    for i, df in enumerate(_log_batches(spark)):
        plain.write_batch(df, i)
        packed.write_batch(df, i)
    want = sorted(tuple(r) for r in plain.read(spark).collect())
    assert want == [(1, "a", 13), (2, "b", 20), (3, None, 31), (4, "d", 40)]
    current = packed.read(spark)
    assert sorted(tuple(r) for r in current.collect()) == want
    files = current.inputFiles()
    assert any("/snapshots/upto=4" in f for f in files)
    assert not any("/updates/batch=" in f for f in files)


def test_replayed_compaction_gives_the_same_snapshot(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "log"), ["k", "s"], {"v": F.max}, compact_every=2)
    batches = _log_batches(spark)
    for i, df in enumerate(batches[:3]):
        log.write_batch(df, i)
    first = sorted(tuple(r) for r in log.read(spark).collect())
    log.write_batch(batches[2], 2)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == first
    snap = spark.read.parquet(str(tmp_path / "log" / "snapshots" / "upto=2"))
    assert snap.groupBy("k", "s").count().filter(F.col("count") > 1).count() == 0
