-- uses: orders
SELECT count(*) AS otif_vendor_count,
       count(DISTINCT VendorReliabilityTier) AS otif_unique_tier_count,
       count(DISTINCT VendorReliabilityTier) = 1 AS single_tier_warning
FROM votif
