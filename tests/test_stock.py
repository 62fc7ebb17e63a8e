"""Stock, costing, ordering and repeat checks against counting unit by unit."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from caskflow.operators.forecast import brand_demand_forecast, purchase_order_calendar
from caskflow.operators.matching import repeated_rows, sole_source_exposure
from caskflow.operators.stock import period_matched_profit
from tests.builders import make_sources


def day(n):
    return (dt.date(2024, 1, 1) + dt.timedelta(days=n)).isoformat()


def test_profit_costs_each_unit_from_the_oldest_stock(spark):
    rng = random.Random(3)
    buy = [dict(Brand=rng.randrange(6), ReceivingDate=day(rng.randrange(-20, 300)), Quantity=rng.randrange(-1, 9),
                PurchasePrice=rng.choice([None, D(0), D("1.50"), D("2.25"), D(9)])) for _ in range(150)]
    sell = [dict(Brand=rng.randrange(7), SalesDate=rng.choice([day(rng.randrange(-20, 360)), "TBD"]), SalesQuantity=rng.randrange(-1, 6),
                 SalesDollars=rng.choice([None, D(10), D("20.50")])) for _ in range(200)]
    opening = [dict(Brand=b, Store=s, onHand=rng.choice([None, -3, 0, 7])) for b in range(7) for s in range(3)]
    prices = [dict(Brand=b, PurchasePrice=p) for b in (0, 1, 2, 3, 6) for p in (D(0), D(3), D(2))]
    got = {(r.Brand, r.YearMonth): r for r in period_matched_profit(make_sources(
        spark, purchase_lines=buy, store_sales=sell, begin_inventory=opening, price_list=prices)).collect()}

    supply, months = defaultdict(list), defaultdict(lambda: [0, D(0)])
    for row in opening:
        supply[row["Brand"]] += [2.0 if row["Brand"] in (0, 1, 2, 3, 6) else None] * max(0, row["onHand"] or 0)
    days = defaultdict(list)
    for row in buy:
        if row["ReceivingDate"] >= "2024-01-01" and row["Quantity"] > 0 and (row["PurchasePrice"] or 0) > 0:
            days[row["ReceivingDate"], row["Brand"]] += [float(row["PurchasePrice"])] * row["Quantity"]
    for (_, brand), units in sorted(days.items()):
        supply[brand] += [sum(units) / len(units)] * len(units)
    for row in sell:
        if "2024" <= row["SalesDate"] < "2025" and row["SalesQuantity"] > 0:
            months[row["Brand"], row["SalesDate"][:7]][0] += row["SalesQuantity"]
            months[row["Brand"], row["SalesDate"][:7]][1] += row["SalesDollars"] or 0
    assert got.keys() == months.keys()
    for (brand, month), (units, dollars) in sorted(months.items()):
        taken = [supply[brand].pop(0) if supply[brand] else None for _ in range(units)]
        row, cost = got[brand, month], sum(c for c in taken if c)
        assert (row.UnitsSold, row.SalesDollars, row.UncostedUnits) == (units, dollars, taken.count(None))
        assert row.CostOfSales == pytest.approx(cost, abs=1e-6)
        assert row.GrossProfit == (None if None in taken else pytest.approx(float(dollars) - cost, abs=1e-6))


def test_a_part_month_is_no_season_and_stock_serves_first_months(spark):
    rows = [dict(Brand=1, SalesDate=f"2024-{m:02d}-10", SalesQuantity=100 + 10 * m) for m in range(1, 13)]
    rows += [dict(Brand=1, SalesDate="2023-12-31", SalesQuantity=1)]
    src = make_sources(spark, store_sales=rows, end_inventory=[dict(Brand=1, onHand=n) for n in (100, 50, -9, None)])
    forecast = brand_demand_forecast(src.sales).first()
    assert forecast.ForecastUnits == pytest.approx(110)
    months = sorted(purchase_order_calendar(src.sales, src.end_inventory).collect(), key=lambda r: r.DemandMonth)
    assert [m.DemandMonth for m in months] == [f"2025-{m:02d}" for m in range(1, 13)]
    assert [m.ExpectedUnits for m in months] == pytest.approx([100 + 10 * m for m in range(1, 13)])
    assert [m.OrderUnits for m in months[:3]] == pytest.approx([0, 80, 130])
    assert months[0].OrderBy == dt.date(2024, 12, 15)


def test_a_part_month_as_only_december_is_left_out(spark):
    rows = [dict(Brand=1, SalesDate=f"2024-{m:02d}-10", SalesQuantity=100) for m in range(1, 12)]
    rows += [dict(Brand=1, SalesDate="2023-12-31", SalesQuantity=1)]
    assert brand_demand_forecast(make_sources(spark, store_sales=rows).sales).first().ForecastUnits == pytest.approx(100)


def test_repeated_rows(spark):
    rows = [(1, None, D(5)), (1, None, D(5)), (1, None, D(5)), (1, "a", D(5)), (1, "A", D(5)), (2, "b", None), (2, "b", None)]
    frame = spark.createDataFrame(rows, "`a.b` int, t string, Dollars decimal(18,2)")
    assert tuple(repeated_rows("x", frame, "Dollars").first()) == ("x", 7, 3, D(10))
    assert tuple(repeated_rows("x", frame.limit(0), None).first()) == ("x", 0, 0, None)


def test_sole_source_counts_linked_vendors_as_one(spark):
    def line(vendor, name, brand, dollars):
        return dict(VendorNumber=vendor, VendorName=name, Brand=brand, PurchasePrice=D(1), Quantity=1, Dollars=D(dollars))

    src = make_sources(spark, purchase_lines=[
        line(1, "North", 10, 4), line(2, "North", 10, 6), line(2, "North", 11, 5), line(3, "South", 11, 5), line(3, "South", 12, 0)])
    found = {r.VendorNumber: tuple(r)[1:] for r in sole_source_exposure(src).collect()}
    assert found == {1: (1, 4, 1, 4, 100.0), 2: (2, 11, 1, 6, pytest.approx(600 / 11)), 3: (2, 5, 1, 0, 0.0)}


def test_rows_with_nulls_in_different_columns_are_no_repeats(spark):
    frame = spark.createDataFrame([(None, "a", D(5)), ("a", None, D(5)), ("a", "", D(5)), ("a", "", D(5))], "t string, u string, Dollars decimal(18,2)")
    assert tuple(repeated_rows("x", frame, "Dollars").first()) == ("x", 4, 1, D(5))


def test_repeated_rows_are_found_without_sending_texts(spark):
    frame = spark.createDataFrame([("a", D(5))], "long_text string, Dollars decimal(18,2)")
    plan = repeated_rows("x", frame, "Dollars")._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sent and not any("long_text" in line for line in sent)
