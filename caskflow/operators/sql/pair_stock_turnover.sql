-- uses: parts
SELECT VendorNumber, Brand, StockTurnover FROM pia
