"""Lead times with open orders: worked by hand, and a share of exactly one half."""

from __future__ import annotations

import datetime as dt

from caskflow.operators.open_orders import lead_time_with_open_orders
from caskflow.sources.landing import clean_source
from tests.builders import raw_frame


def medians(spark, orders, as_of):
    """orders: (vendor, order date, receipt or None), each one order."""
    lines = [{"VendorNumber": v, "PONumber": n, "Brand": 1, "PODate": o, "ReceivingDate": r} for n, (v, o, r) in enumerate(orders)]
    purchases = clean_source("purchase_lines", raw_frame(spark, "purchase_lines", lines))
    found = lead_time_with_open_orders(purchases, [dt.date.fromisoformat(as_of)]).collect()
    return {row.VendorNumber: (row.Orders, row.OpenOrders, row.MedianLeadDays) for row in found}


def test_ten_orders_worked_by_hand(spark):
    """As of the 31st, six orders took 2, 4, 4, 6, 9 and 12 days; four wait since 3, 5, 20 and
    30 days. The share left after 2 days is 9/10, after 4 it is 9/10 * 6/8 = 27/40, after 6
    27/40 * 4/5 = 27/50, after 9 27/50 * 3/4 = 81/200: the median is 9. Received orders alone
    would say 4."""
    orders = [(1, "2024-01-01", f"2024-01-{1 + days:02}") for days in (2, 4, 4, 6, 9, 12)]
    orders += [(1, "2024-01-28", None), (1, "2024-01-26", "2024-02-05"), (1, "2024-01-11", None), (1, "2024-01-01", "2024-03-01")]
    assert medians(spark, orders, "2024-01-31") == {1: (10, 4, 9)}


def test_ties_edges_and_orders_left_out(spark):
    orders = [(1, "2024-01-01", "2024-01-04"), (1, "2024-01-01", "2024-01-09"),  # one of two left: the lower median
              (2, "2024-01-01", None), (2, "2024-01-01", None), (2, "2024-01-01", "2024-01-03"),
              (3, "2024-01-05", "2024-01-01"), (3, None, "2024-01-01"), (3, "2024-02-01", "2024-02-02"), (None, "2024-01-01", None),
              (4, "2024-01-31", "2024-01-31")]
    # thirds and sevenths whose exact product is one half
    orders += [(5, "2024-01-01", f"2024-01-{2 + n // 2:02}") for n in range(14)]
    assert medians(spark, orders, "2024-01-31") == {1: (2, 0, 3), 2: (3, 2, None), 4: (1, 0, 0), 5: (14, 0, 4)}
