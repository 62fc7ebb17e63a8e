-- uses: parts
WITH t AS (
  SELECT (SELECT CAST(coalesce(sum(Dollars) FILTER (WHERE PurchasePrice > 0), 0) AS DOUBLE) FROM c_purchases) AS raw_p,
         (SELECT CAST(coalesce(sum(SalesDollars), 0) AS DOUBLE) FROM c_sales) AS raw_s,
         (SELECT CAST(coalesce(sum(Freight), 0) AS DOUBLE) FROM c_invoices) AS raw_f,
         (SELECT CAST(coalesce(sum(TotalPurchaseDollars) FILTER (WHERE CostBasisAvailable = 1), 0) AS DOUBLE) FROM vs) AS reb_p,
         (SELECT CAST(coalesce(sum(TotalSalesDollars), 0) AS DOUBLE) FROM vs) AS reb_s,
         (SELECT coalesce(CAST(sum(CAST(sign(FreightCost) * floor(abs(FreightCost) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE) / 1000000.0, 0.0) FROM vs) AS reb_f)
SELECT 'purchases' AS measure, raw_p AS raw_total, reb_p AS rebuilt_total, abs(raw_p - reb_p) < 0.01 AS matches FROM t
UNION ALL SELECT 'sales', raw_s, reb_s, abs(raw_s - reb_s) < 0.01 FROM t
UNION ALL SELECT 'freight', raw_f, reb_f, abs(raw_f - reb_f) < 0.01 FROM t
