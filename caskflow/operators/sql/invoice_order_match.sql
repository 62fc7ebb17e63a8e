WITH p AS (SELECT VendorNumber, PONumber, sum(Quantity) AS q, sum(Dollars) AS d, count(*) AS n FROM purchase_lines GROUP BY 1, 2),
i AS (SELECT VendorNumber, PONumber, sum(Quantity) AS q, sum(Dollars) AS d, count(*) AS n FROM vendor_invoices GROUP BY 1, 2)
SELECT coalesce(p.VendorNumber, i.VendorNumber) AS VendorNumber, coalesce(p.PONumber, i.PONumber) AS PONumber,
  CAST(coalesce(p.q, 0) AS BIGINT) AS PurchaseQuantity, CAST(coalesce(p.d, 0) AS DECIMAL(38,2)) AS PurchaseDollars,
  CAST(coalesce(i.q, 0) AS BIGINT) AS InvoicedQuantity, CAST(coalesce(i.d, 0) AS DECIMAL(38,2)) AS InvoicedDollars,
  coalesce(i.n, 0) AS Invoices,
  CASE WHEN i.n IS NULL THEN 'not_invoiced' WHEN p.n IS NULL THEN 'no_purchase_lines'
       WHEN coalesce(p.q, 0) = coalesce(i.q, 0) AND abs(coalesce(p.d, 0) - coalesce(i.d, 0)) < 0.01 THEN 'matched'
       ELSE 'differs' END AS Status
FROM p FULL JOIN i ON p.VendorNumber IS NOT DISTINCT FROM i.VendorNumber AND p.PONumber = i.PONumber
