-- uses: names
SELECT count(*) AS canonical_vendor_count,
       count(*) FILTER (WHERE k > 1) AS vendor_name_variants_detected
FROM (SELECT VendorNumber, count(*) AS k FROM name_counts GROUP BY VendorNumber)
