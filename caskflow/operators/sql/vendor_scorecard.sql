-- uses: parts, orders
WITH v AS (
  SELECT VendorNumber, count(*) AS Pairs,
         CAST(coalesce(sum(TotalPurchaseDollars) FILTER (WHERE CostBasisAvailable = 1), 0) AS DECIMAL(38,2)) AS PurchaseDollars,
         CAST(coalesce(sum(TotalSalesDollars), 0) AS DECIMAL(38,2)) AS SalesDollars,
         CAST(coalesce(sum(GrossProfit), 0) AS DECIMAL(38,2)) AS GrossProfit,
         sum(TotalSalesDollars) FILTER (WHERE CostBasisAvailable = 1) AS costed_sales,
         coalesce(CAST(sum(CAST(sign(UnsoldInventoryValue) * floor(abs(UnsoldInventoryValue) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE) / 1000000.0, 0.0) AS UnsoldValue,
         coalesce(CAST(sum(CAST(sign(FreightCost) * floor(abs(FreightCost) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE) / 1000000.0, 0.0) AS FreightCost
  FROM vs WHERE VendorNumber IS NOT NULL GROUP BY VendorNumber),
tot AS (SELECT sum(PurchaseDollars) AS allspend FROM v)
SELECT v.VendorNumber, n.VendorName, v.Pairs, v.PurchaseDollars, v.SalesDollars, v.GrossProfit,
       CASE WHEN v.costed_sales <> 0
            THEN 100.0 * CAST(v.GrossProfit AS DOUBLE) / CAST(v.costed_sales AS DOUBLE) END AS MarginPct,
       v.UnsoldValue, v.FreightCost,
       CASE WHEN tot.allspend <> 0
            THEN 100.0 * CAST(v.PurchaseDollars AS DOUBLE) / CAST(tot.allspend AS DOUBLE) END AS SpendSharePct,
       l.AvgLeadTimeDays, o.OTIFRatePct, o.VendorReliabilityTier
FROM v CROSS JOIN tot
LEFT JOIN vnm n ON n.VendorNumber = v.VendorNumber
LEFT JOIN vlt l ON l.VendorNumber = v.VendorNumber
LEFT JOIN votif o ON o.VendorNumber = v.VendorNumber
