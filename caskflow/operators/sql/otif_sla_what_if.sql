-- uses: orders
WITH wi AS (
  SELECT s.VendorNumber, n.VendorName, CAST(s.n AS BIGINT) AS TotalPOs,
         CAST(s.on14 AS BIGINT) AS OnTimePOs14,
         CAST(s.on14 AS DOUBLE) / CAST(s.n AS DOUBLE) * 100.0 AS OTIFRatePct14,
         CAST(s.on7 AS BIGINT) AS OnTimePOs7,
         CAST(s.on7 AS DOUBLE) / CAST(s.n AS DOUBLE) * 100.0 AS OTIFRatePct7
  FROM lead_stats s LEFT JOIN vnm n ON n.VendorNumber = s.VendorNumber),
tiers AS (
  SELECT *,
         CASE WHEN OTIFRatePct14 >= 95 THEN 'TIER_1_RELIABLE'
              WHEN OTIFRatePct14 >= 80 THEN 'TIER_2_ACCEPTABLE' ELSE 'TIER_3_AT_RISK' END AS Tier14,
         CASE WHEN OTIFRatePct7 >= 95 THEN 'TIER_1_RELIABLE'
              WHEN OTIFRatePct7 >= 80 THEN 'TIER_2_ACCEPTABLE' ELSE 'TIER_3_AT_RISK' END AS Tier7
  FROM wi)
SELECT VendorNumber, VendorName, TotalPOs, OnTimePOs14, OTIFRatePct14, Tier14, OnTimePOs7,
       OTIFRatePct7, Tier7, Tier14 <> Tier7 AS TierChanged
FROM tiers
