-- uses: parts
SELECT d.Brand, d.Rows, d.Descriptions, d.Prices, d.MinPrice, d.MaxPrice,
       l.Description AS KeptDescription
FROM (SELECT Brand, count(*) AS Rows, count(DISTINCT Description) AS Descriptions,
             count(DISTINCT Price) AS Prices, min(Price) AS MinPrice, max(Price) AS MaxPrice
      FROM c_prices WHERE Brand IS NOT NULL GROUP BY Brand HAVING count(*) > 1) d
LEFT JOIN plc l ON l.Brand = d.Brand
