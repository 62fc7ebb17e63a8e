-- uses: cleaned
-- Kaplan-Meier median lead time per vendor at each month's end. The rounding lets a share
-- of exactly one half count as such.
WITH ord AS (
  SELECT VendorNumber, PONumber, min(PODate) AS o, max(ReceivingDate) AS r FROM c_purchases
  WHERE VendorNumber IS NOT NULL AND PONumber IS NOT NULL GROUP BY ALL
  HAVING min(PODate) IS NOT NULL AND (max(ReceivingDate) IS NULL OR max(ReceivingDate) >= min(PODate))),
ends AS (SELECT last_day(make_date(2024, CAST(m AS INT), 1)) AS "AsOf" FROM range(1, 13) t(m)),
known AS (
  SELECT "AsOf", VendorNumber, coalesce(r <= "AsOf", false) AS received,
         CASE WHEN r <= "AsOf" THEN r - o ELSE "AsOf" - o END AS days
  FROM ord JOIN ends ON o <= "AsOf"),
steps AS (
  SELECT "AsOf", VendorNumber, days, count(*) FILTER (WHERE received) AS done,
         sum(count(*)) OVER (PARTITION BY "AsOf", VendorNumber ORDER BY days DESC) AS risk
  FROM known GROUP BY "AsOf", VendorNumber, days),
shares AS (
  SELECT "AsOf", VendorNumber, days,
         product(1 - done / risk) OVER (PARTITION BY "AsOf", VendorNumber ORDER BY days) AS remaining
  FROM steps WHERE done > 0)
SELECT k."AsOf", k.VendorNumber, count(*) AS Orders, count(*) FILTER (WHERE NOT received) AS OpenOrders,
       any_value(m.days) AS MedianLeadDays
FROM known k LEFT JOIN (
  SELECT "AsOf", VendorNumber, CAST(min(days) AS BIGINT) AS days FROM shares WHERE round(remaining, 12) <= 0.5 GROUP BY ALL) m
  ON m."AsOf" = k."AsOf" AND m.VendorNumber = k.VendorNumber
GROUP BY k."AsOf", k.VendorNumber
