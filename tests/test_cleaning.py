"""Landing rules: Unicode trimming, strict dates, volumes and CSV binding by name."""

from pyspark.sql import functions as F

from caskflow.functions.cleaning import clean_text, clean_text_sql, parse_iso_date, parse_iso_date_sql, to_volume
from caskflow.sources.landing import clean_source, read_raw


def test_clean_text_strips_unicode_whitespace(spark):
    df = spark.createDataFrame(
        [(" Acme\t",), (" Acme Co ",), ("   ",), (None,), ("a  b",)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["Acme", "Acme Co", None, None, "a  b"]


def test_parse_iso_date_is_strict(spark):
    vals = ["2024-02-29", " 2024-12-31 ", "2024-02-30", "31/12/2024", "N/A", "", "2024-2-03",
            None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert [str(g) if g else None for g in got] == [
        "2024-02-29", "2024-12-31", None, None, None, None, None, None]


def test_volume_parsing(spark):
    df = spark.createDataFrame([("750",), ("Unknown",), (" 1750 ",), ("NaN",)], "s string")
    got = [r[0] for r in df.select(to_volume("s")).collect()]
    assert [float(g) if g is not None else None for g in got] == [750.0, None, 1750.0, None]


def test_csv_columns_bind_by_name(spark, tmp_path):
    # Made-up extract with reordered columns, an extra column, doubled quotes and a '12.0' key.
    path = tmp_path / "vendor_invoices.csv"
    path.write_text(
        'Freight,Extra,VendorName,VendorNumber,PONumber\n'
        '"1.50",z,"Acme ""Best"" Inc ",12.0,7\n'
        ',z,Birch,3,8\n')
    raw = read_raw(spark, "vendor_invoices", str(path), fmt="csv")
    rows = clean_source("vendor_invoices", raw).orderBy("VendorNumber").collect()
    assert rows[0].VendorNumber == 3 and rows[0].Freight is None
    assert rows[1].VendorNumber == 12 and rows[1].VendorName == 'Acme "Best" Inc'
    assert float(rows[1].Freight) == 1.5 and rows[1].PONumber == 7


def test_landing_keeps_every_row(spark, data_root):
    raw = read_raw(spark, "store_sales", f"{data_root}/odd/store_sales.parquet")
    landed = clean_source("store_sales", raw)
    assert landed.count() == raw.count()
    assert "VendorNumber" in landed.columns and "VendorNo" not in landed.columns
    assert landed.filter(F.col("SalesDate").isNull()).count() > 0


def test_dates_that_a_cast_takes_in_other_shapes_are_null(spark):
    texts = ["2024-01-05", "2024-01-5T", "2024-1-005", "+024-01-05", "12024-1-05", "2024-01-0\u0665", "2024-1-5 x",
             "\u00a02024-01-05\t", " 024-01-05", "2024-02-30", "", None]
    frame = spark.createDataFrame([(text,) for text in texts], "d string")
    rows = frame.select(parse_iso_date("d").alias("a"), F.expr(parse_iso_date_sql("d")).alias("b")).collect()
    good = [str(r.a) for r in rows]
    assert good == [str(r.b) for r in rows]
    assert good == ["2024-01-05", *["None"] * 6, "2024-01-05", *["None"] * 4]


def test_text_is_stripped_at_either_end(spark):
    texts = ["a", " a", "a ", "\u3000a b\u00a0", "\u00e9", "a\u00e9", "a\u2003", "\x7f", "~", "!", " ", "", None]
    frame = spark.createDataFrame([(text,) for text in texts], "t string")
    rows = frame.select("t", clean_text("t").alias("a"), F.expr(clean_text_sql("t")).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [((r.t or "").strip() or None,) * 2 for r in rows]
