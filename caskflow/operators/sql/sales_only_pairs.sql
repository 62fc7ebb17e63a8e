-- uses: parts
SELECT s.VendorNumber, s.Brand, coalesce(s.Description, l.Description) AS Description,
       s.TotalSalesQuantity, s.TotalSalesDollars
FROM spt s LEFT JOIN plc l ON l.Brand = s.Brand
WHERE NOT EXISTS (SELECT 1 FROM ppt p WHERE p.VendorNumber = s.VendorNumber AND p.Brand = s.Brand)
