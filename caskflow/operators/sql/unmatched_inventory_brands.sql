-- uses: parts
SELECT b.Brand, b.AvgInventoryValue
FROM bai b WHERE NOT EXISTS (SELECT 1 FROM ppt p WHERE p.Brand = b.Brand)
