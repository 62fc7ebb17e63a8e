-- uses: orders
WITH m AS (
  SELECT YearMonth, CAST(sum(MonthlyDollars) AS DECIMAL(38,2)) AS MonthlySales
  FROM vsm GROUP BY YearMonth),
j AS (
  SELECT *, max(CASE WHEN substr(YearMonth, 6, 2) = '01' THEN MonthlySales END)
              OVER (PARTITION BY substr(YearMonth, 1, 4)) AS jan
  FROM m),
i AS (
  SELECT *, CASE WHEN jan <> 0 THEN 100.0 * CAST(MonthlySales AS DOUBLE) / CAST(jan AS DOUBLE) END AS idx
  FROM j)
SELECT YearMonth, MonthlySales, idx AS IndexVsJanuary, idx - 100.0 AS PctVsJanuary
FROM i
