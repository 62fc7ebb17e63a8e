-- uses: parts
SELECT f.VendorNumber, f.FreightCost,
       CAST(coalesce(t.spend, 0) AS DECIMAL(38,2)) AS PurchaseDollars,
       CASE WHEN t.spend IS NULL THEN 'no_cost_basis_purchases' ELSE 'non_positive_spend' END AS Reason
FROM vft f
LEFT JOIN (SELECT VendorNumber, sum(TotalPurchaseDollars) AS spend FROM ppt GROUP BY VendorNumber) t
  ON t.VendorNumber = f.VendorNumber
WHERE t.spend IS NULL OR t.spend <= 0
