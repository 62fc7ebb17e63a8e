"""The position used for equal-count margin groups agrees with a plain sort."""

import random

from pyspark.sql import functions as F

from caskflow.operators.profitability import margin_positions


def test_positions_match_a_global_sort(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Many ties and values on bucket edges, plus the two extremes.
        m = rng.choice([-100.0, 100.0, 0.0, 0.01, -0.01, round(rng.uniform(-100, 100), 2),
                        rng.uniform(-100, 100)])
        rows.append((i % 37, i, m))
    df = spark.createDataFrame(rows, "VendorNumber long, Brand long, ProfitMargin double")
    got = {(r.VendorNumber, r.Brand): r._pos for r in
           margin_positions(df, "ProfitMargin", ["VendorNumber", "Brand"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    expected = {(v, b): i + 1 for i, (v, b, _) in enumerate(ordered)}
    assert got == expected


def test_a_margin_held_by_a_third_of_the_rows_is_split_across_tasks(spark):
    rng = random.Random(11)
    rows = [(i % 5, i, 25.0 if i % 3 == 0 else round(rng.uniform(-100, 100), 3))
            for i in range(6000)]
    df = spark.createDataFrame(rows, "VendorNumber long, Brand long, ProfitMargin double")
    pos = margin_positions(df, "ProfitMargin", ["VendorNumber", "Brand"], parts=8)
    got = {(r.VendorNumber, r.Brand): r._pos for r in pos.collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    assert got == {(v, b): i + 1 for i, (v, b, _) in enumerate(ordered)}
    hot = (df.repartitionByRange(8, "ProfitMargin", "VendorNumber", "Brand")
           .filter(F.col("ProfitMargin") == 25.0)
           .select(F.spark_partition_id().alias("p")).distinct().count())
    assert hot > 1
