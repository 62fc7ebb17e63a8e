-- Cleaned sources, as landing defines them: text stripped of surrounding Unicode
-- whitespace with blanks as null, yyyy-MM-dd dates parsed strictly, Volume as a decimal.
t_purchases AS (
  SELECT * REPLACE (
    NULLIF(regexp_replace(Description, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS Description,
    NULLIF(regexp_replace(VendorName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS VendorName,
    NULLIF(regexp_replace(PODate, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS PODate,
    NULLIF(regexp_replace(ReceivingDate, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS ReceivingDate)
  FROM purchase_lines),
c_purchases AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(PODate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(PODate, '%Y-%m-%d') AS DATE) END AS PODate,
    CASE WHEN regexp_full_match(ReceivingDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(ReceivingDate, '%Y-%m-%d') AS DATE) END AS ReceivingDate)
  FROM t_purchases),
t_sales AS (
  SELECT * EXCLUDE (VendorNo) REPLACE (
    NULLIF(regexp_replace(Description, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS Description,
    NULLIF(regexp_replace(VendorName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS VendorName,
    NULLIF(regexp_replace(SalesDate, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS SalesDate),
    VendorNo AS VendorNumber
  FROM store_sales),
c_sales AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(SalesDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(SalesDate, '%Y-%m-%d') AS DATE) END AS SalesDate)
  FROM t_sales),
c_invoices AS (
  SELECT * REPLACE (NULLIF(regexp_replace(VendorName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS VendorName)
  FROM vendor_invoices),
c_prices AS (
  SELECT * REPLACE (
    NULLIF(regexp_replace(Description, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS Description,
    TRY_CAST(NULLIF(regexp_replace(Volume, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS DECIMAL(18,4)) AS Volume)
  FROM price_list),
c_begin AS (SELECT Brand, onHand, Price FROM begin_inventory),
c_end AS (SELECT Brand, onHand, Price FROM end_inventory)
