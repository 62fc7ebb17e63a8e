"""The forecast and risk models against plain pandas versions of the same rules."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import pandas as pd
import pytest

from caskflow.operators.forecast import brand_demand_forecast
from caskflow.operators.risk import po_late_receipt_risk
from tests.builders import make_sources


def test_forecast_matches_pandas(spark):
    rng = random.Random(3)
    rows = []
    for brand in (1, 2, 3):
        for m in range(1, 13):
            if brand == 3 and m in (11, 12):
                continue  # a brand with no sales in the last months
            for _ in range(rng.randint(1, 3)):
                rows.append(dict(Brand=brand, VendorNo=9, SalesQuantity=rng.randint(0, 20),
                                 SalesDate=f"2024-{m:02d}-{rng.randint(1, 28):02d}",
                                 SalesDollars=D(1), InventoryId="x", Store=1))
    rows.append(dict(Brand=1, VendorNo=9, SalesQuantity=5, SalesDate="TBD",
                     SalesDollars=D(1), InventoryId="x", Store=1))
    src = make_sources(spark, store_sales=rows)
    got = {r.Brand: r for r in brand_demand_forecast(src.sales).collect()}

    df = pd.DataFrame([r for r in rows if r["SalesDate"] != "TBD"])
    df["Month"] = df["SalesDate"].str[:7]
    units = df.groupby(["Brand", "Month"])["SalesQuantity"].sum()
    totals = units.groupby(level="Month").sum()
    mean_total = totals.mean()
    index = {int(m[5:]): v / mean_total for m, v in totals.items()}
    last = max(totals.index)
    recent = ["2024-10", "2024-11", "2024-12"]
    assert last == "2024-12"
    for brand in (1, 2, 3):
        des = [units.get((brand, m), 0) / index[int(m[5:])] for m in recent]
        level = sum(des) / 3
        expected = level * index.get(1, 1.0)
        assert got[brand].ForecastMonth == "2025-01"
        assert math.isclose(got[brand].ForecastUnits, expected, rel_tol=1e-9)


def test_risk_matches_pandas(spark):
    rng = random.Random(5)
    rows = []
    for po in range(60):
        v = rng.choice([1, 2, 3])
        start = dt.date(2024, rng.randint(1, 12), rng.randint(1, 28))
        lead = rng.choice([3, 10, 14, 15, 30]) + (5 if v == 3 else 0)
        is_open = po % 13 == 0
        for _ in range(rng.randint(1, 3)):
            recv = None if is_open else (start + dt.timedelta(days=lead)).isoformat()
            rows.append(dict(VendorNumber=v, PONumber=po, Brand=rng.choice([10, 11, 12]),
                             PODate=start.isoformat(), ReceivingDate=recv,
                             PurchasePrice=D(1), Quantity=1, Dollars=D(1),
                             InventoryId="x", Store=1))
    src = make_sources(spark, purchase_lines=rows)
    got = {r.PONumber: r for r in po_late_receipt_risk(src.purchases).collect()}

    df = pd.DataFrame(rows)
    po = df.groupby("PONumber").agg(v=("VendorNumber", "first"), d=("PODate", "min"),
                                    last=("ReceivingDate", lambda s: None if s.isna().any()
                                          else max(s)))
    po["open"] = po["last"].isna()
    po["lead"] = [None if o else (dt.date.fromisoformat(x) - dt.date.fromisoformat(d)).days
                  for o, x, d in zip(po["open"], po["last"], po["d"])]
    po["y"] = [0.0 if o else float(lead > 14) for o, lead in zip(po["open"], po["lead"])]
    po["n"] = [0.0 if o else 1.0 for o in po["open"]]
    po["month"] = [int(d[5:7]) for d in po["d"]]
    base = po["y"].sum() / po["n"].sum()
    k = 5.0

    def sm(late, n):
        return (late + k * base) / (n + k)

    def logit(p):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return math.log(p / (1 - p))
    brands = df[["PONumber", "Brand"]].drop_duplicates().merge(po[["y", "n"]], left_on="PONumber",
                                                              right_index=True)
    bsum = brands.groupby("Brand")[["y", "n"]].sum()
    for p_id, r in po.iterrows():
        vs = po[po["v"] == r["v"]][["y", "n"]].sum()
        ms = po[po["month"] == r["month"]][["y", "n"]].sum()
        vr = sm(vs["y"] - r["y"], vs["n"] - r["n"])
        mr = sm(ms["y"] - r["y"], ms["n"] - r["n"])
        bs = brands[brands["PONumber"] == p_id]
        br = sum(sm(bsum.loc[b, "y"] - r["y"], bsum.loc[b, "n"] - r["n"])
                 for b in bs["Brand"]) / len(bs)
        b0 = logit(base)
        z = b0 + (logit(vr) - b0) + (logit(br) - b0) + (logit(mr) - b0)
        g = got[p_id]
        assert g.IsOpen == bool(r["open"])
        assert g.VendorLateRate == pytest.approx(vr, rel=1e-9)
        assert g.BrandMixLateRate == pytest.approx(br, rel=1e-9)
        assert g.OrderMonthLateRate == pytest.approx(mr, rel=1e-9)
        assert g.RiskScore == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9)
