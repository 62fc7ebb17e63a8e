-- uses: cleaned
WITH o AS (SELECT Store, Brand, sum(coalesce(onHand, 0)) AS n FROM begin_inventory GROUP BY 1, 2),
c AS (SELECT Store, Brand, sum(coalesce(onHand, 0)) AS n FROM end_inventory GROUP BY 1, 2),
r AS (SELECT Store, Brand, sum(coalesce(Quantity, 0)) AS n FROM c_purchases WHERE year(ReceivingDate) = 2024 GROUP BY 1, 2),
s AS (SELECT Store, Brand, sum(coalesce(SalesQuantity, 0)) AS n FROM c_sales WHERE year(SalesDate) = 2024 GROUP BY 1, 2),
k AS (SELECT Store, Brand FROM o UNION SELECT Store, Brand FROM c UNION SELECT Store, Brand FROM r UNION SELECT Store, Brand FROM s),
j AS (SELECT k.Store, k.Brand, coalesce(o.n, 0) AS o, coalesce(r.n, 0) AS r, coalesce(s.n, 0) AS s, coalesce(c.n, 0) AS c
  FROM k LEFT JOIN o USING (Store, Brand) LEFT JOIN c USING (Store, Brand) LEFT JOIN r USING (Store, Brand) LEFT JOIN s USING (Store, Brand))
SELECT Store, Brand, o AS OpeningUnits, r AS ReceivedUnits, s AS SoldUnits, o + r - s AS ExpectedUnits, c AS CountedUnits, c - (o + r - s) AS VarianceUnits
FROM j
