-- uses: cleaned
SELECT VendorNumber, Brand,
       count(*) FILTER (WHERE coalesce(PurchasePrice, 0) = 0) AS ZeroPriceRows,
       count(*) AS Lines,
       CAST(coalesce(sum(Dollars) FILTER (WHERE coalesce(PurchasePrice, 0) = 0), 0) AS DECIMAL(38,2)) AS ZeroDollars
FROM c_purchases
WHERE VendorNumber IS NOT NULL AND Brand IS NOT NULL
GROUP BY VendorNumber, Brand
HAVING count(*) FILTER (WHERE coalesce(PurchasePrice, 0) = 0) > 0
