-- Filings and balance sheet facts per quarter and form.
SELECT source_file, form, count(DISTINCT adsh) AS filing_count, count(*) AS fact_count
FROM raw_num n JOIN raw_pre p USING (source_file, adsh, tag)
JOIN (SELECT DISTINCT source_file, adsh, form FROM raw_sub) USING (source_file, adsh)
WHERE stmt = 'BS'
GROUP BY ALL
