-- uses: cleaned
WITH by_name AS (
  SELECT VendorNumber, VendorName, round(sum(Dollars), 2) AS s
  FROM c_purchases WHERE PurchasePrice > 0 GROUP BY VendorNumber, VendorName),
spend AS (
  SELECT VendorNumber, CAST(sum(s) AS DECIMAL(38,2)) AS Spend FROM by_name GROUP BY VendorNumber),
cum AS (
  SELECT VendorNumber, Spend,
         CASE WHEN sum(Spend) OVER () <> 0 THEN
           100.0 * CAST(sum(Spend) OVER (ORDER BY Spend DESC, VendorNumber ASC NULLS LAST
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(Spend) OVER () AS DOUBLE) END AS csh
  FROM spend),
tiered AS (
  SELECT Spend,
         CASE WHEN sign(csh) * floor(abs(csh) * 100.0 + 0.5) / 100.0 + 0.0 <= 80 THEN 'A — Critical'
              WHEN sign(csh) * floor(abs(csh) * 100.0 + 0.5) / 100.0 + 0.0 <= 95 THEN 'B — Important'
              ELSE 'C — Tail' END AS ABCTier
  FROM cum),
raw AS (SELECT sum(Dollars) AS r FROM c_purchases WHERE PurchasePrice > 0),
per_tier AS (
  SELECT ABCTier, count(*) AS VendorCount, sum(Spend) AS ts,
         CASE WHEN (SELECT r FROM raw) <> 0
              THEN 100.0 * CAST(sum(Spend) AS DOUBLE) / CAST((SELECT r FROM raw) AS DOUBLE) END AS p
  FROM tiered GROUP BY ABCTier)
SELECT ABCTier, VendorCount, CAST(round(ts, 2) AS DECIMAL(38,2)) AS TierSpend,
       sign(p) * floor(abs(p) * 10.0 + 0.5) / 10.0 + 0.0 AS TierSharePct
FROM per_tier
