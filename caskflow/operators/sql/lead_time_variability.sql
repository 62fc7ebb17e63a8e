-- uses: cleaned
WITH po AS (
  SELECT VendorNumber, PONumber, min(VendorName) AS VendorName,
         CAST(min(ReceivingDate) - min(PODate) AS BIGINT) AS Lead
  FROM c_purchases WHERE PODate IS NOT NULL AND ReceivingDate IS NOT NULL
  GROUP BY VendorNumber, PONumber),
v AS (SELECT * FROM po WHERE Lead >= 0),
st AS (
  SELECT VendorNumber, count(*) AS n, sum(Lead) AS sx, sum(Lead * Lead) AS sxx,
         min(Lead) AS mn, max(Lead) AS mx, count(*) FILTER (WHERE Lead <= 14) AS on14
  FROM v GROUP BY VendorNumber HAVING count(*) >= 5),
nm AS (
  SELECT VendorNumber, VendorName FROM (
    SELECT VendorNumber, VendorName, row_number() OVER (
      PARTITION BY VendorNumber ORDER BY count(*) DESC, VendorName ASC) AS rn
    FROM v WHERE VendorName IS NOT NULL GROUP BY VendorNumber, VendorName) WHERE rn = 1),
sc AS (
  SELECT VendorNumber, CAST(n AS BIGINT) AS TotalPOs,
         CAST(sx AS DOUBLE) / CAST(n AS DOUBLE) AS av,
         CAST(mn AS BIGINT) AS MinLeadDays, CAST(mx AS BIGINT) AS MaxLeadDays,
         CAST(CAST(n AS HUGEINT) * sxx - CAST(sx AS HUGEINT) * sx AS DOUBLE)
           / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS var,
         100.0 * CAST(on14 AS DOUBLE) / CAST(n AS DOUBLE) AS r
  FROM st),
rounded AS (
  SELECT *, sign(var) * floor(abs(var) * 100.0 + 0.5) / 100.0 + 0.0 AS LeadTimeVariance FROM sc)
SELECT r0.VendorNumber, nm.VendorName, TotalPOs,
       sign(av) * floor(abs(av) * 10.0 + 0.5) / 10.0 + 0.0 AS AvgLeadDays,
       MinLeadDays, MaxLeadDays, LeadTimeVariance,
       sign(r) * floor(abs(r) * 10.0 + 0.5) / 10.0 + 0.0 AS OTIFRatePct,
       CASE WHEN r >= 95 THEN 'TIER_1_RELIABLE' WHEN r >= 80 THEN 'TIER_2_ACCEPTABLE'
            ELSE 'TIER_3_AT_RISK' END AS ReliabilityTier,
       CAST(rank() OVER (ORDER BY LeadTimeVariance DESC) AS BIGINT) AS VarianceRank
FROM rounded r0 LEFT JOIN nm ON nm.VendorNumber IS NOT DISTINCT FROM r0.VendorNumber
ORDER BY LeadTimeVariance DESC, r0.VendorNumber ASC NULLS LAST LIMIT 15
