-- uses: names
WITH RECURSIVE pairs AS (
  SELECT DISTINCT VendorNumber, VendorName FROM name_rows
  WHERE VendorNumber IS NOT NULL AND VendorName IS NOT NULL),
links AS (
  SELECT a.VendorNumber AS v, b.VendorNumber AS w
  FROM pairs a JOIN pairs b ON a.VendorName = b.VendorName),
reach(v, w) AS (
  SELECT v, w FROM links
  UNION
  SELECT r.v, l.w FROM reach r JOIN links l ON l.v = r.w),
grp AS (SELECT v AS VendorNumber, min(w) AS GroupId FROM reach GROUP BY v)
SELECT VendorNumber, GroupId, count(*) OVER (PARTITION BY GroupId) AS GroupSize
FROM grp
