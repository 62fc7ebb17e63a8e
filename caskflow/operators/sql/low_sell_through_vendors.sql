-- uses: parts
WITH g AS (
  SELECT VendorName, count(*) AS SKUCount, sum(TotalPurchaseDollars) AS p,
         CAST(sum(CAST(sign(UnsoldInventoryValue) * floor(abs(UnsoldInventoryValue) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE) / 1000000.0 AS u
  FROM vs WHERE CostBasisAvailable = 1 AND TotalPurchaseDollars > 1000 GROUP BY VendorName),
r AS (
  SELECT *, CASE WHEN p <> 0 THEN 100.0 * u / CAST(p AS DOUBLE) END AS ratio FROM g)
SELECT VendorName, SKUCount, CAST(round(p, 2) AS DECIMAL(38,2)) AS TotalProcured,
       sign(u) * floor(abs(u) * 100.0 + 0.5) / 100.0 + 0.0 AS TotalUnsold,
       sign(ratio) * floor(abs(ratio) * 10.0 + 0.5) / 10.0 + 0.0 AS UnsoldRatioPct
FROM r WHERE sign(ratio) * floor(abs(ratio) * 10.0 + 0.5) / 10.0 + 0.0 > 20
