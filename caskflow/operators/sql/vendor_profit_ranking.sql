-- uses: parts
WITH g AS (
  SELECT VendorName, round(sum(TotalSalesDollars), 2) AS TotalSales,
         round(sum(TotalPurchaseDollars), 2) AS TotalPurchase,
         round(sum(GrossProfit), 2) AS GrossProfit
  FROM vs WHERE CostBasisAvailable = 1 AND TotalSalesDollars > 0 GROUP BY VendorName),
m AS (
  SELECT *, CASE WHEN TotalSales <> 0 THEN CAST(GrossProfit AS DOUBLE) / CAST(TotalSales AS DOUBLE) * 100.0 END AS m,
         rank() OVER (ORDER BY GrossProfit DESC) AS GPRank
  FROM g)
SELECT VendorName, CAST(TotalSales AS DECIMAL(38,2)) AS TotalSales,
       CAST(TotalPurchase AS DECIMAL(38,2)) AS TotalPurchase,
       CAST(GrossProfit AS DECIMAL(38,2)) AS GrossProfit,
       sign(m) * floor(abs(m) * 100.0 + 0.5) / 100.0 + 0.0 AS MarginPct,
       CAST(GPRank AS BIGINT) AS GPRank,
       CASE WHEN m >= 30 THEN 'High margin (≥30%)' WHEN m >= 20 THEN 'Healthy margin (20–30%)'
            WHEN m >= 0 THEN 'Low margin (0–20%)' ELSE 'Negative margin' END AS MarginTier
FROM m ORDER BY GrossProfit DESC, VendorName ASC NULLS LAST LIMIT 15
