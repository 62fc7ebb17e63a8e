-- uses: parts
SELECT VendorNumber, Brand, FreightCost FROM pfa
