-- uses: cleaned
-- Vendor (number, name) rows of the three tables and the canonical name per vendor.
name_rows AS (
  SELECT VendorNumber, VendorName, 'purchases' AS src FROM c_purchases
  UNION ALL SELECT VendorNumber, VendorName, 'sales' FROM c_sales
  UNION ALL SELECT VendorNumber, VendorName, 'invoices' FROM c_invoices),
name_counts AS (
  SELECT VendorNumber, VendorName,
         count(*) FILTER (WHERE src = 'purchases') AS purchase_rows,
         count(*) FILTER (WHERE src = 'sales') AS sales_rows,
         count(*) FILTER (WHERE src = 'invoices') AS invoice_rows,
         count(*) AS total_rows
  FROM name_rows WHERE VendorNumber IS NOT NULL AND VendorName IS NOT NULL
  GROUP BY VendorNumber, VendorName),
vnm AS (
  SELECT VendorNumber, VendorName FROM (
    SELECT VendorNumber, VendorName, row_number() OVER (
      PARTITION BY VendorNumber ORDER BY total_rows DESC, VendorName ASC) AS rn
    FROM name_counts) WHERE rn = 1)
