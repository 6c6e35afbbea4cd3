-- Each value with each balance sheet line that shows it.
SELECT source_file, adsh, tag, coalesce(n.value, -1)::DECIMAL(38, 10) AS value, stmt, plabel
FROM raw_num n JOIN raw_pre p USING (source_file, adsh, tag)
WHERE stmt = 'BS'
