-- Quartiles of the net margin per industry group and year.
WITH annual AS (
    SELECT cik, fy, tag, sic, name, value
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
    WHERE fp = 'FY' AND ddate = period AND qtrs = 4 AND uom = 'USD' AND segments IS NULL AND coreg IS NULL
      AND cik IS NOT NULL AND fy IS NOT NULL AND sic IS NOT NULL AND filed IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, fy, tag
                               ORDER BY filed DESC, adsh DESC, value DESC, sic DESC, name DESC NULLS LAST) = 1
),
margins AS (
    SELECT floor(r.sic / 100)::INTEGER AS industry_group, fy, n.value::DOUBLE / r.value::DOUBLE AS margin
    FROM annual r JOIN annual n USING (cik, fy)
    WHERE r.tag = 'TotalRevenue' AND n.tag = 'NetResult' AND r.value > 0
)
SELECT industry_group, fy, count(*) AS company_count, quantile_cont(margin, 0.25) AS p25,
       quantile_cont(margin, 0.5) AS p50, quantile_cont(margin, 0.75) AS p75, avg((margin < 0)::INTEGER) AS loss_share
FROM margins
GROUP BY ALL
