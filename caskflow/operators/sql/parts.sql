-- uses: names
-- Pair totals, cleaned price list, freight and inventory allocations, vendor_summary.
ppt AS (
  SELECT VendorNumber, Brand,
         min(Description) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0) AS Description,
         CASE WHEN coalesce(sum(Quantity) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0), 0) > 0
              THEN CAST(coalesce(sum(Dollars) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0), 0) AS DOUBLE)
                   / CAST(coalesce(sum(Quantity) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0), 0) AS DOUBLE)
              ELSE CAST(sum(PurchasePrice) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0) AS DOUBLE)
                   / CAST(count(*) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0) AS DOUBLE)
         END AS PurchasePrice,
         CAST(coalesce(sum(Quantity) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0), 0) AS BIGINT) AS TotalPurchaseQuantity,
         CAST(coalesce(sum(Dollars) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0), 0) AS DECIMAL(38,2)) AS TotalPurchaseDollars,
         CAST(count(*) FILTER (WHERE coalesce(PurchasePrice, 0) = 0) AS BIGINT) AS ZeroPriceRowsExcluded
  FROM c_purchases
  WHERE VendorNumber IS NOT NULL AND Brand IS NOT NULL
  GROUP BY VendorNumber, Brand
  HAVING count(*) FILTER (WHERE coalesce(PurchasePrice, 0) <> 0) > 0),
spt AS (
  SELECT VendorNumber, Brand, min(Description) AS Description,
         CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS TotalSalesQuantity,
         CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(38,2)) AS TotalSalesDollars,
         CAST(coalesce(sum(SalesPrice), 0) AS DECIMAL(38,2)) AS TotalSalesPrice,
         CAST(coalesce(sum(ExciseTax), 0) AS DECIMAL(38,2)) AS TotalExciseTax
  FROM c_sales WHERE VendorNumber IS NOT NULL AND Brand IS NOT NULL
  GROUP BY VendorNumber, Brand),
plc AS (
  SELECT Brand, Description, Price AS ActualPrice, CAST(Volume AS DECIMAL(18,4)) AS Volume FROM (
    SELECT *, row_number() OVER (PARTITION BY Brand ORDER BY Description ASC NULLS LAST,
                                 Price DESC NULLS LAST, Volume ASC NULLS LAST) AS rn
    FROM c_prices WHERE Brand IS NOT NULL) WHERE rn = 1),
vft AS (
  SELECT VendorNumber, CAST(coalesce(sum(Freight), 0) AS DECIMAL(38,2)) AS FreightCost
  FROM c_invoices WHERE VendorNumber IS NOT NULL GROUP BY VendorNumber),
bai AS (
  SELECT Brand, BeginValue, EndValue,
         CAST(BeginValue + EndValue AS DOUBLE) / 2.0 AS AvgInventoryValue FROM (
    SELECT Brand,
           CAST(coalesce(sum(v) FILTER (WHERE snap = 'b'), 0) AS DECIMAL(38,2)) AS BeginValue,
           CAST(coalesce(sum(v) FILTER (WHERE snap = 'e'), 0) AS DECIMAL(38,2)) AS EndValue
    FROM (SELECT Brand, 'b' AS snap, coalesce(onHand, 0) * coalesce(Price, 0) AS v FROM c_begin
          UNION ALL
          SELECT Brand, 'e', coalesce(onHand, 0) * coalesce(Price, 0) FROM c_end)
    WHERE Brand IS NOT NULL GROUP BY Brand)),
pfa AS (
  SELECT p.VendorNumber, p.Brand,
         CASE WHEN f.FreightCost IS NOT NULL AND t.spend > 0
              THEN CAST(f.FreightCost AS DOUBLE) * CAST(p.TotalPurchaseDollars AS DOUBLE)
                   / CAST(t.spend AS DOUBLE)
              ELSE 0.0 END AS FreightCost
  FROM ppt p
  JOIN (SELECT VendorNumber, sum(TotalPurchaseDollars) AS spend FROM ppt GROUP BY VendorNumber) t
    ON t.VendorNumber = p.VendorNumber
  LEFT JOIN vft f ON f.VendorNumber = p.VendorNumber),
pia_all AS (
  SELECT p.VendorNumber, p.Brand, p.TotalPurchaseDollars, i.AvgInventoryValue,
         CASE WHEN i.AvgInventoryValue IS NULL THEN NULL
              WHEN t.spend = 0 THEN 0.0
              ELSE CAST(p.TotalPurchaseDollars AS DOUBLE) / CAST(t.spend AS DOUBLE) END AS InventoryShare
  FROM ppt p
  JOIN (SELECT Brand, sum(TotalPurchaseDollars) AS spend FROM ppt GROUP BY Brand) t
    ON t.Brand = p.Brand
  LEFT JOIN bai i ON i.Brand = p.Brand),
pia AS (
  SELECT VendorNumber, Brand, InventoryShare,
         AvgInventoryValue * InventoryShare AS AllocatedAvgInventoryValue,
         CASE WHEN AvgInventoryValue * InventoryShare > 0
              THEN CAST(TotalPurchaseDollars AS DOUBLE) / (AvgInventoryValue * InventoryShare)
         END AS StockTurnover
  FROM pia_all),
vs AS (
  SELECT coalesce(p.VendorNumber, s.VendorNumber) AS VendorNumber,
         n.VendorName,
         coalesce(p.Brand, s.Brand) AS Brand,
         CASE WHEN p.VendorNumber IS NOT NULL THEN coalesce(p.Description, l.Description)
              ELSE coalesce(s.Description, l.Description) END AS Description,
         p.PurchasePrice,
         l.ActualPrice, l.Volume,
         coalesce(p.TotalPurchaseQuantity, 0) AS TotalPurchaseQuantity,
         CAST(coalesce(p.TotalPurchaseDollars, 0) AS DECIMAL(38,2)) AS TotalPurchaseDollars,
         coalesce(s.TotalSalesQuantity, 0) AS TotalSalesQuantity,
         CAST(coalesce(s.TotalSalesDollars, 0) AS DECIMAL(38,2)) AS TotalSalesDollars,
         CAST(coalesce(s.TotalSalesPrice, 0) AS DECIMAL(38,2)) AS TotalSalesPrice,
         CAST(coalesce(s.TotalExciseTax, 0) AS DECIMAL(38,2)) AS TotalExciseTax,
         CASE WHEN p.VendorNumber IS NOT NULL THEN f.FreightCost ELSE 0.0 END AS FreightCost,
         CASE WHEN p.VendorNumber IS NOT NULL
              THEN CAST(coalesce(s.TotalSalesDollars, 0) - p.TotalPurchaseDollars AS DECIMAL(38,2)) END AS GrossProfit,
         CASE WHEN p.VendorNumber IS NOT NULL AND coalesce(s.TotalSalesDollars, 0) > 0
              THEN CAST(coalesce(s.TotalSalesDollars, 0) - p.TotalPurchaseDollars AS DOUBLE)
                   / CAST(s.TotalSalesDollars AS DOUBLE) * 100.0 END AS ProfitMargin,
         CASE WHEN p.VendorNumber IS NOT NULL THEN i.StockTurnover END AS StockTurnover,
         CASE WHEN p.VendorNumber IS NOT NULL AND p.TotalPurchaseQuantity > 0
              THEN CAST(coalesce(s.TotalSalesQuantity, 0) AS DOUBLE) / CAST(p.TotalPurchaseQuantity AS DOUBLE) END AS SellThroughRate,
         CASE WHEN p.VendorNumber IS NOT NULL AND p.TotalPurchaseDollars > 0
              THEN CAST(coalesce(s.TotalSalesDollars, 0) AS DOUBLE) / CAST(p.TotalPurchaseDollars AS DOUBLE) END AS SalesToPurchaseRatio,
         CASE WHEN p.VendorNumber IS NOT NULL
              THEN CAST(greatest(p.TotalPurchaseQuantity - coalesce(s.TotalSalesQuantity, 0), 0) AS DOUBLE) * p.PurchasePrice
              ELSE 0.0 END AS UnsoldInventoryValue,
         coalesce(p.ZeroPriceRowsExcluded, 0) AS ZeroPriceRowsExcluded,
         CAST(CASE WHEN p.VendorNumber IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS CostBasisAvailable,
         CASE WHEN p.VendorNumber IS NULL THEN 'sales_only_no_2024_purchase'
              WHEN coalesce(s.TotalSalesDollars, 0) > 0 THEN 'matched_purchase_and_sales'
              ELSE 'purchase_only_no_sales' END AS RowType
  FROM ppt p
  FULL OUTER JOIN spt s ON s.VendorNumber = p.VendorNumber AND s.Brand = p.Brand
  LEFT JOIN pfa f ON f.VendorNumber = p.VendorNumber AND f.Brand = p.Brand
  LEFT JOIN pia i ON i.VendorNumber = p.VendorNumber AND i.Brand = p.Brand
  LEFT JOIN vnm n ON n.VendorNumber = coalesce(p.VendorNumber, s.VendorNumber)
  LEFT JOIN plc l ON l.Brand = coalesce(p.Brand, s.Brand))
