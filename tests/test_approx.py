"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest

from caskflow import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    not_larger = sum(1 for x in values if x <= v)
    return v in values and smaller <= math.ceil((q + slack) * n) \
        and not_larger >= math.floor((q - slack) * n)


def test_approx_monthly_activity_within_five_percent(spark, sf):
    exact = {r.YearMonth: r for r in jobs.monthly_purchase_trend(spark, sf).collect()}
    approx = {r.YearMonth: r for r in jobs.approx_monthly_activity(spark, sf).collect()}
    assert set(exact) == set(approx)
    for m, a in approx.items():
        e = exact[m]
        assert a.MonthlyPurchaseDollars == e.MonthlyPurchaseDollars
        assert abs(a.ActiveVendors - e.ActiveVendors) <= 0.05 * e.ActiveVendors
        assert abs(a.TotalPOs - e.TotalPOs) <= 0.05 * e.TotalPOs


def test_approx_vendor_median_lead_rank_error(spark, sf):
    orders = jobs.purchase_order_receipts(spark, sf).collect()
    leads = {}
    for o in orders:
        if o.LeadTimeDays >= 0:
            leads.setdefault(o.VendorNumber, []).append(o.LeadTimeDays)
    got = {r.VendorNumber: r for r in jobs.approx_vendor_median_lead(spark, sf).collect()}
    assert set(got) == set(leads)
    for v, r in got.items():
        assert r.TotalPOs == len(leads[v])
        assert _rank_ok(leads[v], r.MedianLeadDays, 0.5)


def test_approx_margin_bounds_rank_error(spark, sf):
    vs = jobs.vendor_summary(spark, sf).collect()
    margins = [r.ProfitMargin for r in vs if r.CostBasisAvailable == 1
               and r.TotalSalesDollars > 0 and -100 <= r.ProfitMargin <= 100]
    r = jobs.approx_margin_quartile_bounds(spark, sf).first()
    assert r.RowCount == len(margins)
    assert r.P25 <= r.P50 <= r.P75
    for q, v in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75)):
        assert _rank_ok(margins, v, q)
