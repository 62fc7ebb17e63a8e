-- uses: parts
WITH q AS (
  SELECT ProfitMargin,
         ntile(4) OVER (ORDER BY ProfitMargin ASC, VendorNumber ASC, Brand ASC) AS Quartile
  FROM vs WHERE CostBasisAvailable = 1 AND TotalSalesDollars > 0
            AND ProfitMargin BETWEEN -100 AND 100),
g AS (
  SELECT Quartile, count(*) AS SKUCount, min(ProfitMargin) AS mn, max(ProfitMargin) AS mx,
         CAST(sum(CAST(sign(ProfitMargin) * floor(abs(ProfitMargin) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE)
           / 1000000.0 / CAST(count(*) AS DOUBLE) AS av
  FROM q GROUP BY Quartile)
SELECT CAST(Quartile AS BIGINT) AS Quartile, SKUCount,
       sign(mn) * floor(abs(mn) * 10.0 + 0.5) / 10.0 + 0.0 AS MinMarginPct,
       sign(av) * floor(abs(av) * 10.0 + 0.5) / 10.0 + 0.0 AS AvgMarginPct,
       sign(mx) * floor(abs(mx) * 10.0 + 0.5) / 10.0 + 0.0 AS MaxMarginPct
FROM g
