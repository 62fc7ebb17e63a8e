-- uses: parts
SELECT Brand, min(Description) AS Description, CAST(sum(TotalSalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(sum(TotalSalesDollars) AS DECIMAL(38,2)) AS SalesDollars
FROM vs GROUP BY Brand
ORDER BY UnitsSold DESC, Brand ASC LIMIT 20
