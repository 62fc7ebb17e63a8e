-- uses: names
SELECT c.VendorNumber, c.VendorName, c.purchase_rows, c.sales_rows, c.invoice_rows,
       c.total_rows, coalesce(c.VendorName = m.VendorName, false) AS is_canonical
FROM name_counts c LEFT JOIN vnm m ON m.VendorNumber = c.VendorNumber
