-- Statement positions that are used more than once.
SELECT source_file, adsh, report, line, count(*) AS row_count FROM raw_pre GROUP BY ALL HAVING count(*) > 1
