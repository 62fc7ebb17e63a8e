-- uses: parts
SELECT VendorNumber, Brand, InventoryShare, AllocatedAvgInventoryValue
FROM pia WHERE InventoryShare IS NOT NULL
