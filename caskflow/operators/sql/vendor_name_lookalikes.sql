-- uses: names
-- Every name compared with every other one.
WITH seen AS (SELECT DISTINCT VendorNumber, lower(VendorName) AS n FROM name_counts),
alike AS (
  SELECT a.VendorNumber AS VendorA, b.VendorNumber AS VendorB, CAST(min(levenshtein(a.n, b.n)) AS BIGINT) AS Distance
  FROM seen a JOIN seen b ON a.VendorNumber < b.VendorNumber
  WHERE 5 * levenshtein(a.n, b.n) <= greatest(length(a.n), length(b.n))
  GROUP BY ALL)
SELECT VendorA, x.VendorName AS NameA, VendorB, y.VendorName AS NameB, Distance
FROM alike JOIN vnm x ON x.VendorNumber = VendorA JOIN vnm y ON y.VendorNumber = VendorB
