-- uses: orders
SELECT count(*) AS VendorCount,
       CAST(sum(CAST(sign(AvgLeadTimeDays) * floor(abs(AvgLeadTimeDays) * 1000000.0 + 0.5) AS DECIMAL(38,0))) AS DOUBLE)
         / 1000000.0 / CAST(count(AvgLeadTimeDays) AS DOUBLE) AS MeanAvgLead,
       CAST(median(AvgLeadTimeDays) AS DOUBLE) AS MedianAvgLead,
       min(AvgLeadTimeDays) AS MinAvgLead, max(AvgLeadTimeDays) AS MaxAvgLead
FROM vlt
