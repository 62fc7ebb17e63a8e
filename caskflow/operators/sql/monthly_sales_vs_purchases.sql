-- uses: cleaned
WITH s AS (
  SELECT strftime(SalesDate, '%Y-%m') AS YearMonth, sum(SalesDollars) AS sd
  FROM c_sales WHERE VendorNumber IS NOT NULL AND Brand IS NOT NULL AND SalesDate IS NOT NULL
  GROUP BY 1),
p AS (
  SELECT strftime(PODate, '%Y-%m') AS YearMonth, sum(Dollars) AS pd
  FROM c_purchases WHERE PODate IS NOT NULL AND PurchasePrice > 0 GROUP BY 1),
j AS (
  SELECT coalesce(s.YearMonth, p.YearMonth) AS YearMonth,
         CAST(coalesce(s.sd, 0) AS DECIMAL(38,2)) AS SalesDollars,
         CAST(coalesce(p.pd, 0) AS DECIMAL(38,2)) AS PurchaseDollars
  FROM s FULL OUTER JOIN p ON p.YearMonth = s.YearMonth)
SELECT YearMonth, SalesDollars, PurchaseDollars,
       CASE WHEN PurchaseDollars <> 0
            THEN CAST(SalesDollars AS DOUBLE) / CAST(PurchaseDollars AS DOUBLE) END AS SalesToPurchaseRatio
FROM j
