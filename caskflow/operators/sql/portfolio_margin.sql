-- uses: parts
WITH t AS (
  SELECT CAST(coalesce(sum(TotalSalesDollars), 0) AS DECIMAL(38,2)) AS TotalSales,
         CAST(coalesce(sum(GrossProfit), 0) AS DECIMAL(38,2)) AS TotalGrossProfit
  FROM vs WHERE RowType = 'matched_purchase_and_sales')
SELECT TotalSales, TotalGrossProfit,
       CASE WHEN TotalSales <> 0
            THEN 100.0 * CAST(TotalGrossProfit AS DOUBLE) / CAST(TotalSales AS DOUBLE) END AS PortfolioMarginPct
FROM t
