"""caskflow: procurement, sales and inventory analytics for a beverage distributor on Spark.

The package turns six raw extracts (purchase lines, store sales, vendor invoices, the price
list and two stock snapshots) into vendor and brand KPI tables, delivery metrics, business
analyses and a validation record. Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the shuffles.
"""

__version__ = "0.1.0"
