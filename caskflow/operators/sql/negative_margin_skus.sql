-- uses: parts
WITH q AS (
  SELECT *, rank() OVER (ORDER BY ProfitMargin ASC) AS WorstMarginRank
  FROM vs WHERE CostBasisAvailable = 1 AND TotalSalesDollars > 50000
            AND ProfitMargin > -100 AND ProfitMargin < 0)
SELECT VendorNumber, VendorName, Brand, Description,
       CAST(round(TotalSalesDollars, 2) AS DECIMAL(38,2)) AS AnnualSales,
       CAST(round(TotalPurchaseDollars, 2) AS DECIMAL(38,2)) AS AnnualCost,
       CAST(round(GrossProfit, 2) AS DECIMAL(38,2)) AS GrossProfit,
       sign(ProfitMargin) * floor(abs(ProfitMargin) * 100.0 + 0.5) / 100.0 + 0.0 AS MarginPct,
       CAST(WorstMarginRank AS BIGINT) AS WorstMarginRank
FROM q ORDER BY ProfitMargin ASC, VendorNumber ASC, Brand ASC LIMIT 10
