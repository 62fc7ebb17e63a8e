"""A hand-computed example covering the summary rules, allocations, lead time, name
choice, reconciliation and the spend analyses."""

import math

import pytest

from caskflow.functions import labels
from caskflow.operators import (
    concentration, names, price_list, purchases, sales, summary,
)
from tests.builders import make_sources


def _purchase(v, name, brand, desc, po, podate, recv, price, qty, dollars):
    return dict(VendorNumber=v, VendorName=name, Brand=brand, Description=desc, PONumber=po,
                PODate=podate, ReceivingDate=recv, PurchasePrice=price, Quantity=qty,
                Dollars=dollars, InventoryId="x", Store=1)


@pytest.fixture(scope="module")
def src(spark):
    from decimal import Decimal as D
    p = [
        _purchase(1, "Acme Inc ", 10, "Gin", 100, "2024-01-01", "2024-01-06", D(4), 10, D(40)),
        _purchase(1, "Acme Inc", 10, "Gin", 100, "2024-01-01", "2024-01-17", D(8), 30, D(240)),
        _purchase(1, "Acme LLC", 11, None, 101, "2024-02-01", "2024-02-15", D(12), 10, D(120)),
        _purchase(1, "Acme Inc", 10, "Gin", 102, "2024-02-10", "2024-02-08", D(0), 5, D(0)),
        _purchase(2, "Birch", 10, "Gin", 200, "2024-03-01", "2024-03-04", D(7), 20, D(140)),
    ]
    s = [
        dict(VendorNo=1, VendorName="Acme Inc", Brand=10, Description="Gin",
             SalesDate="2024-01-20", SalesPrice=D(12), SalesQuantity=30, SalesDollars=D(360),
             ExciseTax=D(3)),
        dict(VendorNo=2, VendorName="Birch", Brand=10, Description="Gin",
             SalesDate="2024-03-10", SalesPrice=D(8), SalesQuantity=25, SalesDollars=D(200),
             ExciseTax=D(2)),
        dict(VendorNo=2, VendorName="Birch", Brand=12, Description="Rum", SalesDate="bad",
             SalesPrice=D(15), SalesQuantity=2, SalesDollars=D(30), ExciseTax=D(1)),
    ]
    prices = [dict(Brand=10, Description="Gin", Price=D(12), Volume="750"),
              dict(Brand=10, Description="Gin", Price=D(13), Volume="750"),
              dict(Brand=11, Description="Port", Price=D(20), Volume="Unknown")]
    inv = [dict(VendorNumber=1, VendorName="Acme Inc", Freight=D(20), PONumber=100),
           dict(VendorNumber=2, VendorName="Birch", Freight=D(7), PONumber=200),
           dict(VendorNumber=3, VendorName="Cedar", Freight=D(5), PONumber=300)]
    begin = [dict(Brand=10, onHand=10, Price=D(12)), dict(Brand=13, onHand=1, Price=D(10))]
    end = [dict(Brand=10, onHand=5, Price=D(12)), dict(Brand=11, onHand=4, Price=D(20))]
    return make_sources(spark, purchase_lines=p, store_sales=s, price_list=prices,
                        vendor_invoices=inv, begin_inventory=begin, end_inventory=end)


def _by_pair(df):
    return {(r.VendorNumber, r.Brand): r for r in df.collect()}


def test_vendor_summary_rows(src):
    rows = _by_pair(summary.vendor_summary(src))
    assert set(rows) == {(1, 10), (2, 10), (1, 11), (2, 12)}
    a = rows[(1, 10)]
    assert a.RowType == labels.MATCHED and a.Description == "Gin" and a.VendorName == "Acme Inc"
    assert a.PurchasePrice == pytest.approx(7) and float(a.ActualPrice) == 13
    assert float(a.TotalPurchaseDollars) == 280 and float(a.TotalSalesDollars) == 360
    assert a.FreightCost == pytest.approx(14) and float(a.GrossProfit) == 80
    assert a.ProfitMargin == pytest.approx(200 / 9) and a.StockTurnover == pytest.approx(14 / 3)
    assert a.SellThroughRate == pytest.approx(0.75) and a.UnsoldInventoryValue == pytest.approx(70)
    assert a.ZeroPriceRowsExcluded == 1 and a.CostBasisAvailable == 1
    b = rows[(2, 10)]
    assert b.ProfitMargin == pytest.approx(30) and b.StockTurnover == pytest.approx(14 / 3)
    assert b.SellThroughRate == pytest.approx(1.25) and b.UnsoldInventoryValue == 0
    c = rows[(1, 11)]
    assert c.RowType == labels.PURCHASE_ONLY and c.Description == "Port"
    assert c.ProfitMargin is None and c.StockTurnover == pytest.approx(3)
    assert c.UnsoldInventoryValue == pytest.approx(120) and c.FreightCost == pytest.approx(6)
    d = rows[(2, 12)]
    assert d.RowType == labels.SALES_ONLY and d.Description == "Rum" and d.PurchasePrice is None
    assert d.CostBasisAvailable == 0 and d.FreightCost == 0 and d.StockTurnover is None


def test_names_and_price_list(src):
    nm = {r.VendorNumber: r.VendorName for r in names.vendor_name_map(src).collect()}
    assert nm == {1: "Acme Inc", 2: "Birch", 3: "Cedar"}
    v = names.vendor_name_variants(src).first()
    assert (v.canonical_vendor_count, v.vendor_name_variants_detected) == (3, 1)
    q = price_list.price_list_quality(src.prices).first()
    assert q.unknown_volume_rows == 1 and q.brand_fanout is True


def test_spend_concentration_and_abc(src):
    top = {r.VendorName: r for r in
           concentration.vendor_spend_concentration(src.purchases).collect()}
    assert float(top["Acme Inc"].TotalPurchaseDollars) == 400
    assert math.isclose(top["Acme Inc"].SharePct, 74.07)
    assert math.isclose(top["Birch"].SharePct, 25.93)
    tiers = {r.ABCTier: r.VendorCount for r in
             concentration.vendor_abc_tiers(src.purchases).collect()}
    assert tiers == {labels.ABC_A: 1, labels.ABC_C: 1}


def test_weighted_price_falls_back_to_plain_mean(spark):
    from decimal import Decimal as D
    p = [_purchase(1, "A", 1, "x", 1, None, None, D(5), 0, D(0)),
         _purchase(1, "A", 1, "x", 1, None, None, D(7), 0, D(0))]
    src = make_sources(spark, purchase_lines=p)
    r = purchases.purchase_pair_totals(src.purchases).first()
    assert r.PurchasePrice == pytest.approx(6)


def test_plain_mean_price_option(src):
    rows = _by_pair(summary.vendor_summary(src, price="mean"))
    assert rows[(1, 10)].PurchasePrice == pytest.approx(6)
    assert rows[(1, 10)].UnsoldInventoryValue == pytest.approx(60)
