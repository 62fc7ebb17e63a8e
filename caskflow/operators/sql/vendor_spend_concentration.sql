-- uses: cleaned
WITH by_name AS (
  SELECT VendorNumber, VendorName, round(sum(Dollars), 2) AS s
  FROM c_purchases WHERE PurchasePrice > 0 GROUP BY VendorNumber, VendorName),
spend AS (
  SELECT VendorNumber, CAST(sum(s) AS DECIMAL(38,2)) AS Spend FROM by_name GROUP BY VendorNumber),
top_name AS (
  SELECT VendorNumber, VendorName FROM (
    SELECT VendorNumber, VendorName, row_number() OVER (
      PARTITION BY VendorNumber ORDER BY s DESC NULLS LAST, VendorName ASC) AS rn
    FROM by_name WHERE VendorName IS NOT NULL) WHERE rn = 1),
cum AS (
  SELECT sp.VendorNumber, t.VendorName, sp.Spend,
         sum(sp.Spend) OVER () AS total,
         sum(sp.Spend) OVER (ORDER BY sp.Spend DESC, sp.VendorNumber ASC NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         rank() OVER (ORDER BY sp.Spend DESC) AS SpendRank
  FROM spend sp LEFT JOIN top_name t ON t.VendorNumber IS NOT DISTINCT FROM sp.VendorNumber),
pct AS (
  SELECT *,
         CASE WHEN total <> 0 THEN 100.0 * CAST(Spend AS DOUBLE) / CAST(total AS DOUBLE) END AS sh,
         CASE WHEN total <> 0 THEN 100.0 * CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS csh
  FROM cum)
SELECT CAST(SpendRank AS BIGINT) AS SpendRank, VendorNumber, VendorName,
       Spend AS TotalPurchaseDollars,
       sign(sh) * floor(abs(sh) * 100.0 + 0.5) / 100.0 + 0.0 AS SharePct,
       sign(csh) * floor(abs(csh) * 100.0 + 0.5) / 100.0 + 0.0 AS CumulativeSharePct
FROM pct WHERE SpendRank <= 10
