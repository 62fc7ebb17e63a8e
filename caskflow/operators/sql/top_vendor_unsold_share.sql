-- uses: parts
WITH g AS (
  SELECT VendorName,
         coalesce(sum(CAST(sign(UnsoldInventoryValue) * floor(abs(UnsoldInventoryValue) * 1000000.0 + 0.5) AS DECIMAL(38,0))), 0) AS micro
  FROM vs WHERE CostBasisAvailable = 1 GROUP BY VendorName),
t AS (
  SELECT CAST(coalesce((SELECT sum(micro) FROM (SELECT micro FROM g ORDER BY micro DESC LIMIT 10)), 0) AS DOUBLE) / 1000000.0 AS top,
         CAST(coalesce((SELECT sum(micro) FROM g), 0) AS DOUBLE) / 1000000.0 AS total)
SELECT top AS TopUnsold, total AS TotalUnsold,
       CASE WHEN total <> 0 THEN 100.0 * top / total END AS TopSharePct
FROM t
