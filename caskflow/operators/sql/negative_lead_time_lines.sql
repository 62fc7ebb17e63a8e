-- uses: cleaned
SELECT VendorNumber, VendorName, PONumber, PODate, ReceivingDate,
       CAST(ReceivingDate - PODate AS BIGINT) AS LeadTimeDays
FROM c_purchases
WHERE PODate IS NOT NULL AND ReceivingDate IS NOT NULL AND ReceivingDate < PODate
ORDER BY LeadTimeDays ASC, VendorNumber ASC NULLS LAST, PONumber ASC NULLS LAST,
         VendorName ASC NULLS LAST
LIMIT 20
