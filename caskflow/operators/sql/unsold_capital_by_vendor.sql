-- uses: parts
WITH g AS (
  SELECT VendorName, count(*) AS SKUCount,
         coalesce(sum(CAST(sign(UnsoldInventoryValue) * floor(abs(UnsoldInventoryValue) * 1000000.0 + 0.5) AS DECIMAL(38,0))), 0) AS micro
  FROM vs WHERE CostBasisAvailable = 1 GROUP BY VendorName),
c AS (
  SELECT VendorName, SKUCount,
         CAST(sign(micro) * ((abs(CAST(micro AS HUGEINT)) + 5000) // 10000) AS HUGEINT) AS cents
  FROM g),
r AS (
  SELECT VendorName, SKUCount, CAST(cents AS DOUBLE) / 100.0 AS v,
         CAST(sum(cents) OVER () AS DOUBLE) / 100.0 AS t,
         CAST(sum(cents) OVER (ORDER BY cents DESC, VendorName ASC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0 AS run,
         rank() OVER (ORDER BY cents DESC) AS UnsoldRank,
         row_number() OVER (ORDER BY cents DESC, VendorName ASC NULLS LAST) AS rn
  FROM c),
p AS (
  SELECT *, CASE WHEN t <> 0 THEN 100.0 * v / t END AS sh,
         CASE WHEN t <> 0 THEN 100.0 * run / t END AS csh
  FROM r)
SELECT VendorName, v AS UnsoldValue, SKUCount,
       sign(sh) * floor(abs(sh) * 100.0 + 0.5) / 100.0 + 0.0 AS ShareOfTotalPct,
       sign(csh) * floor(abs(csh) * 100.0 + 0.5) / 100.0 + 0.0 AS CumulativeSharePct,
       CAST(UnsoldRank AS BIGINT) AS UnsoldRank
FROM p WHERE rn <= 10
