-- uses: parts
WITH a AS (
  SELECT count(*) FILTER (WHERE ProfitMargin > 0) AS positive_margin_rows,
         count(*) FILTER (WHERE ProfitMargin <= 0) AS non_positive_margin_rows,
         count(*) FILTER (WHERE ProfitMargin IS NULL) AS null_margin_rows,
         count(*) FILTER (WHERE abs(ProfitMargin) > 100) AS margin_abs_gt_100_rows,
         count(*) FILTER (WHERE SellThroughRate > 2) AS sellthrough_gt_2_rows,
         max(SellThroughRate) AS mx, min(ProfitMargin) AS mn,
         CAST(sum(CAST(sign(UnsoldInventoryValue) * floor(abs(UnsoldInventoryValue) * 1000000.0 + 0.5) AS DECIMAL(38,0)))
              FILTER (WHERE CostBasisAvailable = 1) AS DOUBLE) / 1000000.0 AS unsold
  FROM vs)
SELECT positive_margin_rows, non_positive_margin_rows, null_margin_rows, margin_abs_gt_100_rows,
       sellthrough_gt_2_rows,
       sign(mx) * floor(abs(mx) * 10000.0 + 0.5) / 10000.0 + 0.0 AS max_sellthrough_rate,
       coalesce(sign(mn) * floor(abs(mn) * 100.0 + 0.5) / 100.0 + 0.0, 0.0) AS min_profit_margin,
       coalesce(unsold, 0.0) AS costed_unsold_total
FROM a
