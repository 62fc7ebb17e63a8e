-- uses: names
-- Purchase orders dated by first and last receipt, and per-vendor lead statistics.
por AS (
  SELECT VendorNumber, PONumber, min(PODate) AS PODate,
         min(ReceivingDate) AS FirstReceivingDate, max(ReceivingDate) AS LastReceivingDate,
         CAST(max(ReceivingDate) - min(PODate) AS BIGINT) AS LeadTimeDays,
         count(*) AS Lines
  FROM c_purchases
  WHERE VendorNumber IS NOT NULL AND PONumber IS NOT NULL
    AND PODate IS NOT NULL AND ReceivingDate IS NOT NULL
  GROUP BY VendorNumber, PONumber),
lead_stats AS (
  SELECT VendorNumber,
         count(*) FILTER (WHERE LeadTimeDays >= 0) AS n,
         sum(LeadTimeDays) FILTER (WHERE LeadTimeDays >= 0) AS sx,
         sum(LeadTimeDays * LeadTimeDays) FILTER (WHERE LeadTimeDays >= 0) AS sxx,
         min(LeadTimeDays) FILTER (WHERE LeadTimeDays >= 0) AS mn,
         max(LeadTimeDays) FILTER (WHERE LeadTimeDays >= 0) AS mx,
         count(*) FILTER (WHERE LeadTimeDays < 0) AS neg,
         count(*) FILTER (WHERE LeadTimeDays >= 0 AND LeadTimeDays <= 14) AS on14,
         count(*) FILTER (WHERE LeadTimeDays >= 0 AND LeadTimeDays <= 7) AS on7
  FROM por GROUP BY VendorNumber
  HAVING count(*) FILTER (WHERE LeadTimeDays >= 0) > 0),
vlt AS (
  SELECT s.VendorNumber, n.VendorName, CAST(s.n AS BIGINT) AS TotalPOs,
         CAST(s.sx AS DOUBLE) / CAST(s.n AS DOUBLE) AS AvgLeadTimeDays,
         CAST(s.mn AS BIGINT) AS MinLeadTimeDays, CAST(s.mx AS BIGINT) AS MaxLeadTimeDays,
         CAST(CAST(s.n AS HUGEINT) * s.sxx - CAST(s.sx AS HUGEINT) * s.sx AS DOUBLE)
           / (CAST(s.n AS DOUBLE) * CAST(s.n AS DOUBLE)) AS LeadTimeVariance,
         CAST(s.neg AS BIGINT) AS NegativeLeadTimeCount
  FROM lead_stats s LEFT JOIN vnm n ON n.VendorNumber = s.VendorNumber),
votif AS (
  SELECT s.VendorNumber, n.VendorName, CAST(s.n AS BIGINT) AS TotalPOs,
         CAST(s.on14 AS BIGINT) AS OnTimePOs,
         CAST(s.on14 AS DOUBLE) / CAST(s.n AS DOUBLE) * 100.0 AS OTIFRatePct,
         CASE WHEN CAST(s.on14 AS DOUBLE) / CAST(s.n AS DOUBLE) * 100.0 >= 95 THEN 'TIER_1_RELIABLE'
              WHEN CAST(s.on14 AS DOUBLE) / CAST(s.n AS DOUBLE) * 100.0 >= 80 THEN 'TIER_2_ACCEPTABLE'
              ELSE 'TIER_3_AT_RISK' END AS VendorReliabilityTier
  FROM lead_stats s LEFT JOIN vnm n ON n.VendorNumber = s.VendorNumber),
vsm AS (
  SELECT m.VendorNumber, m.Brand, m.YearMonth, m.MonthlyQuantity, m.MonthlyDollars, n.VendorName
  FROM (SELECT VendorNumber, Brand, strftime(SalesDate, '%Y-%m') AS YearMonth,
               CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS MonthlyQuantity,
               CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(38,2)) AS MonthlyDollars
        FROM c_sales
        WHERE VendorNumber IS NOT NULL AND Brand IS NOT NULL AND SalesDate IS NOT NULL
        GROUP BY 1, 2, 3) m
  LEFT JOIN vnm n ON n.VendorNumber = m.VendorNumber)
