-- Revenue against the same period a year before.
WITH latest AS (
    SELECT cik, uom, qtrs, ddate, last(value ORDER BY filed, adsh, value) AS revenue
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
    WHERE tag = 'TotalRevenue' AND qtrs BETWEEN 1 AND 4 AND segments IS NULL AND coreg IS NULL
      AND cik IS NOT NULL AND filed IS NOT NULL AND ddate IS NOT NULL AND uom IS NOT NULL AND
      value IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, b.revenue AS prior_revenue, (a.revenue - b.revenue)::DOUBLE / nullif(abs(b.revenue), 0)::DOUBLE AS growth
FROM latest a
LEFT JOIN latest b ON b.cik = a.cik AND b.uom = a.uom AND b.qtrs = a.qtrs AND b.ddate = a.ddate::BIGINT - 10000
