-- uses: parts
WITH q AS (
  SELECT *, rank() OVER (ORDER BY UnsoldInventoryValue DESC) AS UnsoldRank
  FROM vs WHERE CostBasisAvailable = 1 AND UnsoldInventoryValue > 0)
SELECT VendorNumber, Brand, VendorName, Description,
       CAST(round(TotalPurchaseDollars, 2) AS DECIMAL(38,2)) AS TotalPurchased,
       CAST(round(TotalSalesDollars, 2) AS DECIMAL(38,2)) AS TotalSold,
       sign(UnsoldInventoryValue) * floor(abs(UnsoldInventoryValue) * 100.0 + 0.5) / 100.0 + 0.0 AS UnsoldValue,
       sign(SellThroughRate * 100.0) * floor(abs(SellThroughRate * 100.0) * 10.0 + 0.5) / 10.0 + 0.0 AS SellThroughPct,
       CASE WHEN SellThroughRate < 0.80 THEN 'Critical — <80% sold'
            WHEN SellThroughRate < 0.90 THEN 'At risk — 80–90% sold'
            WHEN SellThroughRate < 0.95 THEN 'Monitor — 90–95% sold'
            ELSE 'Healthy — >95% sold' END AS SellThroughStatus,
       CAST(UnsoldRank AS BIGINT) AS UnsoldRank
FROM q ORDER BY UnsoldInventoryValue DESC, VendorNumber ASC, Brand ASC LIMIT 15
