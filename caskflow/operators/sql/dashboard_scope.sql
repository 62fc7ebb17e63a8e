-- uses: parts
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, ActualPrice, Volume,
       TotalPurchaseQuantity, TotalPurchaseDollars, TotalSalesQuantity, TotalSalesDollars,
       TotalSalesPrice, TotalExciseTax, FreightCost, GrossProfit, ProfitMargin, StockTurnover,
       SellThroughRate, SalesToPurchaseRatio, UnsoldInventoryValue, ZeroPriceRowsExcluded,
       CostBasisAvailable, RowType
FROM vs WHERE ProfitMargin > 0
