-- uses: parts
SELECT VendorNumber, VendorName, Brand, Description, TotalSalesDollars, TotalPurchaseDollars,
       GrossProfit, ProfitMargin
FROM vs WHERE GrossProfit IS NOT NULL
ORDER BY GrossProfit DESC, VendorNumber ASC, Brand ASC LIMIT 5
