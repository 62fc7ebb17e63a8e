"""Activity of any span of months against exact counts, also when lines come in batches."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from caskflow.operators.activity import ActivityStore, period_activity
from caskflow.sources.landing import load_sources


def exact(purchases):
    rows = [(r.PODate.strftime("%Y-%m"), r.Dollars or 0, r.VendorNumber, r.PONumber)
            for r in purchases.where("PurchasePrice > 0 AND PODate IS NOT NULL").collect()]
    spans = {}
    for low, high in combinations_with_replacement(sorted({r[0] for r in rows}), 2):
        held = [r for r in rows if low <= r[0] <= high]
        spans[low, high] = (sum(r[1] for r in held), len({r[2] for r in held} - {None}), len({r[3] for r in held}))
    return spans


def check(spark, store, purchases):
    found = {(r.FromMonth, r.ToMonth): r[2:] for r in period_activity(store.days(spark)).collect()}
    expected = exact(purchases)
    assert found.keys() == expected.keys()
    for span, (dollars, *counts) in expected.items():
        assert found[span][0] == dollars
        for estimate, count in zip(found[span][1:], counts):
            assert abs(estimate - count) <= max(1, 0.02 * count)


def test_spans_from_stored_days(spark, data_root, tmp_path):
    purchases = load_sources(spark, f"{data_root}/sf0.01").purchases
    store, early = ActivityStore(str(tmp_path)), F.coalesce(F.col("PODate") < "2024-06-10", F.lit(True))
    assert store.days(spark).count() == 0
    assert store.add(purchases.where(early), 1)
    check(spark, store, purchases.where(early))
    assert store.add(purchases.where(~early), 2)
    assert not store.add(purchases, 2)
    check(spark, store, purchases)
    assert {path.name for path in (tmp_path / "v=2" / "activity").glob("part=*")} == {f"part=2024{month:02}" for month in range(6, 13)}
    before = {tuple(r) for r in period_activity(store.days(spark)).select("FromMonth", "ToMonth", "ActiveVendors", "TotalPOs").collect()}
    store.add(purchases, 3)  # repeated lines change no estimate
    assert before == {tuple(r) for r in period_activity(store.days(spark)).select("FromMonth", "ToMonth", "ActiveVendors", "TotalPOs").collect()}
