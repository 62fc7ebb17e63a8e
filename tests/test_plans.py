"""Writing jobs: landing, full rebuild (including a restart), the analysis suite, samples
and the incremental summary."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.operators.summary import vendor_summary
from caskflow.plans import rebuild
from caskflow.plans.incremental import Batch, IncrementalSummary
from caskflow.sources.landing import load_sources
from caskflow.sources.parts import PartedTables
from caskflow.sources.samples import first_rows, source_samples
from caskflow.testing import rows_equal
from tests.builders import make_sources


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_land_raw_sources_keeps_every_row(spark, sf, tmp_path):
    counts = rebuild.land_raw_sources(spark, sf, str(tmp_path / "landed")).collect()
    assert len(counts) == 6
    for r in counts:
        assert r.rows_read == r.rows_landed == pq.ParquetFile(f"{sf}/{r.source}.parquet").metadata.num_rows
    landed = rebuild.load_landed(spark, str(tmp_path / "landed"))
    assert "VendorNumber" in landed.sales.columns


def published(spark, out, table):
    return spark.read.parquet(rebuild.published_path(spark, out, table))


def test_full_rebuild_counts_and_restart(spark, sf, tmp_path):
    out = str(tmp_path / "rebuild")
    src = load_sources(spark, sf)
    run = rebuild.Rebuild(spark, src, out)
    for step in run.STEPS[:3]:
        run.run_step(step)
    # A new process picks the run up after a stop: finished steps are skipped.
    counts = {r.table: r.rows for r in rebuild.Rebuild(spark, src, out, run.run_id).run().collect()}
    for t in rebuild.OUTPUT_TABLES:
        assert counts[t] == getattr(jobs, t)(spark, sf).count()
    metrics = spark.read.json(rebuild.published_path(spark, out, "validation_metrics")).collect()
    assert len(metrics) == 1 and len(metrics[0]) == 31
    ok, msg = rows_equal(published(spark, out, "vendor_summary").collect(), jobs.vendor_summary(spark, sf).collect())
    assert ok, msg


def test_rebuild_stopped_while_publishing_keeps_earlier_outputs(spark, sf, data_root, tmp_path, monkeypatch):
    out = str(tmp_path / "rebuild")
    rebuild.full_rebuild(spark, sf, out)
    before = published(spark, out, "vendor_summary").count()

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(rebuild.storage, "touch", stop)
        with pytest.raises(OSError):
            rebuild.full_rebuild(spark, f"{data_root}/sf0.01", out)
    assert published(spark, out, "vendor_summary").count() == before
    counts = {r.table: r.rows for r in rebuild.full_rebuild(spark, f"{data_root}/sf0.01", out, run_id=2).collect()}
    assert counts["vendor_summary"] == published(spark, out, "vendor_summary").count() > before


def test_outputs_are_sorted_over_several_files(spark, sf, tmp_path):
    out, key = str(tmp_path / "rebuild"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rebuild.full_rebuild(spark, sf, out)
    finally:
        spark.conf.set(key, "true")
    files = sorted(Path(rebuild.published_path(spark, out, "vendor_sales_monthly")).glob("part-*"))
    rows = [row for f in files for row in zip(*pq.read_table(f, columns=["VendorNumber", "Brand", "YearMonth"]).to_pydict().values())]
    assert len(files) > 1 and rows == sorted(rows)


def test_validation_record_keeps_null_fields(spark, tmp_path):
    rebuild.Rebuild(spark, make_sources(spark), str(tmp_path)).run()
    assert len(spark.read.json(rebuild.published_path(spark, str(tmp_path), "validation_metrics")).columns) == 31


def test_rebuild_from_samples(spark, sf, tmp_path):
    sizes = {r.source: r.sample_rows for r in source_samples(spark, sf, str(tmp_path / "samples"), 200).collect()}
    assert sizes["store_sales"] == 200
    counts = rebuild.full_rebuild(spark, str(tmp_path / "samples"), str(tmp_path / "out")).collect()
    assert all(r.rows > 0 for r in counts)


def test_samples_are_the_first_rows_in_file_order(spark, sf):
    raw = spark.read.parquet(f"{sf}/store_sales.parquet")
    got = [r.InventoryId for r in first_rows(raw, 50).collect()]
    expected = pq.read_table(f"{sf}/store_sales.parquet").column("InventoryId").to_pylist()[:50]
    assert got == expected


def test_incremental_summary_equals_batch_and_skips_repeats(spark, sf, tmp_path):
    src = load_sources(spark, sf)
    inc = IncrementalSummary(str(tmp_path / "state"))
    halves = []
    for df in (src.purchases, src.sales):
        cut = df.agg(F.expr("percentile_approx(LoadedAt, 0.5)")).first()[0]
        halves.append((df.filter(F.col("LoadedAt") <= cut), df.filter(F.col("LoadedAt") > cut)))
    inv = src.invoices
    po_cut = inv.agg(F.expr("percentile_approx(PONumber, 0.5)")).first()[0]
    b1 = Batch(halves[0][0], halves[1][0], inv.filter(F.col("PONumber") <= po_cut))
    b2 = Batch(halves[0][1], halves[1][1], inv.filter(F.col("PONumber") > po_cut))
    args = (src.prices, src.begin_inventory, src.end_inventory)
    assert inc.apply(spark, 1, b1, *args)
    assert inc.apply(spark, 2, b2, *args)
    assert not inc.apply(spark, 2, b2, *args)
    ok, msg = rows_equal(inc.summary(spark).collect(), jobs.vendor_summary(spark, sf).collect())
    assert ok, msg


def test_small_batch_rewrites_only_the_parts_it_changes(spark, tmp_path):
    """Vendors 1 and 2 share brand 10; vendor 3 has a brand of its own."""
    def line(vendor, brand, dollars, **more):
        return {"VendorNumber": vendor, "VendorName": f"Vendor {vendor}", "Brand": brand, "PurchasePrice": Decimal(1),
                "Quantity": dollars, "Dollars": Decimal(dollars), "PONumber": 1, "PODate": "2024-01-02", "ReceivingDate": "2024-01-09", **more}

    first = {"purchase_lines": [line(1, 10, 60), line(2, 10, 40), line(3, 30, 10)],
             "store_sales": [{"VendorNo": 4, "VendorName": "Vendor 4", "Brand": 40, "SalesQuantity": 1, "SalesDollars": Decimal(5)}],
             "vendor_invoices": [{"VendorNumber": 3, "VendorName": "Vendor 3", "Freight": Decimal(7), "PONumber": 1}]}
    second = {"purchase_lines": [line(1, 10, 100), line(1, 10, 0, PurchasePrice=Decimal(0))], "store_sales": [], "vendor_invoices": []}
    third = {"purchase_lines": [], "store_sales": [], "vendor_invoices": [{"VendorNumber": 3, "VendorName": "Third", "Freight": Decimal(1), "PONumber": 1}] * 3}
    whole = {"price_list": [{"Brand": 10, "Price": Decimal(3)}], "begin_inventory": [{"Brand": 10, "onHand": 5, "Price": Decimal(4)}],
             "end_inventory": [{"Brand": 30, "onHand": 5, "Price": Decimal(4)}]}
    inc, seen, rewritten = IncrementalSummary(str(tmp_path), parts=64), {}, []
    for number, rows in enumerate((first, second, third, {}), start=1):
        seen = {name: seen.get(name, []) + rows.get(name, []) for name in first}
        if not rows:
            whole["price_list"] = [{"Brand": 10, "Price": Decimal(9)}]
        new, everything = make_sources(spark, **rows, **whole), make_sources(spark, **seen, **whole)
        assert inc.apply(spark, number, Batch(new.purchases, new.sales, new.invoices), new.prices, new.begin_inventory, new.end_inventory)
        ok, msg = rows_equal(inc.summary(spark).collect(), vendor_summary(everything).collect())
        assert ok, msg
        rewritten.append({row.VendorNumber for row in spark.read.parquet(str(tmp_path / f"v={number}" / "vendor_summary")).collect()})
    assert rewritten == [{1, 2, 3, 4}, {1, 2}, {3}, {1, 2, 3, 4}]


def test_batch_that_stopped_half_way_is_applied_again(spark, sf, tmp_path, monkeypatch):
    src = load_sources(spark, sf)
    inc, batch = IncrementalSummary(str(tmp_path)), Batch(src.purchases, src.sales, src.invoices)
    args = (batch, src.prices, src.begin_inventory, src.end_inventory)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(PartedTables, "commit", stop)
        with pytest.raises(OSError):
            inc.apply(spark, 1, *args)
    with pytest.raises(FileNotFoundError):
        inc.summary(spark)
    assert inc.apply(spark, 1, *args)
    ok, msg = rows_equal(inc.summary(spark).collect(), jobs.vendor_summary(spark, sf).collect())
    assert ok, msg
