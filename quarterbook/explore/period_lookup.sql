-- The balance sheet facts published in 2023Q4.
SELECT 2023 AS year, 4 AS quarter, adsh, tag, coalesce(n.value, -1)::DECIMAL(38, 10) AS value, stmt, plabel
FROM raw_num n JOIN raw_pre p USING (source_file, adsh, tag)
WHERE stmt = 'BS' AND source_file = '2023Q4'
