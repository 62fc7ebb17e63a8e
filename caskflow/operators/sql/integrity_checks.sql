-- uses: parts, orders
WITH t AS (
  SELECT (SELECT CAST(coalesce(sum(Dollars) FILTER (WHERE PurchasePrice > 0), 0) AS DOUBLE) FROM c_purchases) AS raw_p,
         (SELECT CAST(coalesce(sum(SalesDollars), 0) AS DOUBLE) FROM c_sales) AS raw_s,
         (SELECT CAST(coalesce(sum(Freight), 0) AS DOUBLE) FROM c_invoices) AS raw_f,
         (SELECT CAST(coalesce(sum(TotalPurchaseDollars) FILTER (WHERE CostBasisAvailable = 1), 0) AS DOUBLE) FROM vs) AS reb_p,
         (SELECT CAST(coalesce(sum(TotalSalesDollars), 0) AS DOUBLE) FROM vs) AS reb_s,
         (SELECT coalesce(CAST(sum(CAST(sign(FreightCost) * floor(abs(FreightCost) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE) / 1000000.0, 0.0) FROM vs) AS reb_f,
         (SELECT count(*) FROM vs) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT VendorNumber, Brand FROM vs)) AS n_pairs,
         (SELECT count(*) FILTER (WHERE CostBasisAvailable = 0) FROM vs) AS sales_only,
         (SELECT count(*) FILTER (WHERE isnan(ProfitMargin) OR isinf(ProfitMargin)) FROM vs) AS bad_margins,
         (SELECT count(*) FILTER (WHERE UnsoldInventoryValue < 0) FROM vs) AS neg_unsold,
         (SELECT count(*) FILTER (WHERE regexp_matches(VendorName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM vs) AS padded,
         (SELECT count(*) FILTER (WHERE SellThroughRate IS NOT NULL AND StockTurnover IS NOT NULL AND SellThroughRate <> StockTurnover) FROM vs) AS differs,
         (SELECT count(DISTINCT YearMonth) FROM vsm) AS months,
         (SELECT count(DISTINCT VendorReliabilityTier) FROM votif) AS tiers)
SELECT 'unique_pairs' AS "check", CAST(n_rows - n_pairs AS DOUBLE) AS observed, n_rows - n_pairs = 0 AS passed FROM t
UNION ALL SELECT 'purchase_total_matches', abs(raw_p - reb_p), abs(raw_p - reb_p) < 0.01 FROM t
UNION ALL SELECT 'sales_total_matches', abs(raw_s - reb_s), abs(raw_s - reb_s) < 0.01 FROM t
UNION ALL SELECT 'freight_total_matches', abs(raw_f - reb_f), abs(raw_f - reb_f) < 0.01 FROM t
UNION ALL SELECT 'sales_only_rows_present', CAST(sales_only AS DOUBLE), sales_only > 0 FROM t
UNION ALL SELECT 'finite_margins', CAST(bad_margins AS DOUBLE), bad_margins = 0 FROM t
UNION ALL SELECT 'unsold_non_negative', CAST(neg_unsold AS DOUBLE), neg_unsold = 0 FROM t
UNION ALL SELECT 'names_unpadded', CAST(padded AS DOUBLE), padded = 0 FROM t
UNION ALL SELECT 'turnover_differs', CAST(differs AS DOUBLE), differs > 0 FROM t
UNION ALL SELECT 'month_coverage', CAST(months AS DOUBLE), months >= 12 FROM t
UNION ALL SELECT 'multiple_tiers', CAST(tiers AS DOUBLE), tiers > 1 FROM t
