-- Total assets as known at each month end of 2022 to 2024.
WITH month_ends AS (
    SELECT strftime(last_day(DATE '2022-01-01' + to_months(step::INTEGER)), '%Y%m%d')::INTEGER AS as_of
    FROM range(36) AS t(step)
)
SELECT cik, as_of, ddate, filed, adsh, value AS assets
FROM raw_num n JOIN raw_sub s USING (source_file, adsh) JOIN month_ends ON filed <= as_of AND ddate <= as_of
WHERE tag = 'TotalAssets' AND qtrs = 0 AND uom = 'USD' AND segments IS NULL AND coreg IS NULL
  AND cik IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik, as_of ORDER BY ddate DESC, filed DESC, adsh DESC, value DESC) = 1
