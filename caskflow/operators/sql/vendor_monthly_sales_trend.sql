-- uses: orders
WITH m AS (
  SELECT VendorNumber, YearMonth, CAST(sum(MonthlyQuantity) AS BIGINT) AS MonthlyQuantity,
         CAST(sum(MonthlyDollars) AS DECIMAL(38,2)) AS MonthlyDollars
  FROM vsm GROUP BY VendorNumber, YearMonth),
l AS (
  SELECT *, lag(MonthlyDollars) OVER (PARTITION BY VendorNumber ORDER BY YearMonth) AS PrevMonthDollars
  FROM m),
c AS (
  SELECT *, CASE WHEN PrevMonthDollars <> 0
                 THEN 100.0 * CAST(MonthlyDollars - PrevMonthDollars AS DOUBLE) / CAST(PrevMonthDollars AS DOUBLE) END AS ch
  FROM l)
SELECT VendorNumber, YearMonth, MonthlyQuantity, MonthlyDollars, PrevMonthDollars,
       sign(ch) * floor(abs(ch) * 10.0 + 0.5) / 10.0 + 0.0 AS MoMChangePct
FROM c
