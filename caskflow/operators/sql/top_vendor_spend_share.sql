-- uses: cleaned
WITH sp AS (
  SELECT VendorNumber, sum(Dollars) AS Spend
  FROM c_purchases WHERE PurchasePrice > 0 GROUP BY VendorNumber),
t AS (
  SELECT (SELECT sum(Spend) FROM (SELECT Spend FROM sp ORDER BY Spend DESC NULLS LAST LIMIT 10)) AS top,
         (SELECT sum(Spend) FROM sp) AS total)
SELECT CAST(coalesce(top, 0) AS DECIMAL(38,2)) AS TopSpend,
       CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS TotalSpend,
       CASE WHEN total <> 0 THEN 100.0 * CAST(top AS DOUBLE) / CAST(total AS DOUBLE) END AS TopSharePct
FROM t
