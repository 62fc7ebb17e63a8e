-- uses: parts
SELECT count(*) AS final_row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT VendorNumber, Brand FROM vs)) AS vendor_brand_duplicate_rows_in_final,
       count(*) FILTER (WHERE RowType = 'matched_purchase_and_sales') AS matched_rows,
       count(*) FILTER (WHERE RowType = 'purchase_only_no_sales') AS purchase_only_rows,
       count(*) FILTER (WHERE RowType = 'sales_only_no_2024_purchase') AS sales_only_rows
FROM vs
