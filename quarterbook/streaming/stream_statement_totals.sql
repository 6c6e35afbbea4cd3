-- Final totals per filing, statement and unit.
SELECT source_file, adsh, stmt, uom, count(*) AS fact_count, sum(value) AS total_value
FROM raw_num n JOIN raw_pre p USING (source_file, adsh, tag)
WHERE stmt IN ('BS', 'IS', 'CF')
GROUP BY ALL
