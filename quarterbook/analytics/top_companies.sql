-- The ten largest companies per industry and year.
WITH annual AS (
    SELECT cik, fy, tag, sic, name, value
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
    WHERE fp = 'FY' AND ddate = period AND qtrs = 4 AND uom = 'USD' AND segments IS NULL AND coreg IS NULL
      AND cik IS NOT NULL AND fy IS NOT NULL AND sic IS NOT NULL AND filed IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, fy, tag
                               ORDER BY filed DESC, adsh DESC, value DESC, sic DESC, name DESC NULLS LAST) = 1
)
SELECT sic, fy, row_number() OVER (PARTITION BY sic, fy ORDER BY value DESC, cik)::INTEGER AS position, cik,
       name AS company_name, value AS revenue,
       value::DOUBLE / (sum(value) OVER (PARTITION BY sic, fy))::DOUBLE AS market_share
FROM annual
WHERE tag = 'TotalRevenue' AND value > 0
QUALIFY position <= 10
