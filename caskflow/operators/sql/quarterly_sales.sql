-- uses: orders
WITH q AS (
  SELECT CAST(substr(YearMonth, 1, 4) AS BIGINT) AS Year,
         CAST(floor((CAST(substr(YearMonth, 6, 2) AS INTEGER) - 1) / 3) + 1 AS BIGINT) AS Quarter,
         CAST(sum(MonthlyDollars) AS DECIMAL(38,2)) AS QuarterSales
  FROM vsm GROUP BY 1, 2),
j AS (
  SELECT *, max(CASE WHEN Quarter = 1 THEN QuarterSales END) OVER (PARTITION BY Year) AS q1
  FROM q)
SELECT Year, Quarter, QuarterSales,
       CASE WHEN q1 <> 0
            THEN 100.0 * CAST(QuarterSales - q1 AS DOUBLE) / CAST(q1 AS DOUBLE) END AS PctVsQ1
FROM j
