-- The loaded values per quarter, after a stop in 2023Q4 and a restart.
SELECT source_file, if(source_file < '2023Q4', 1, 2) AS completed_in_run, count(*) AS row_count,
       count(DISTINCT adsh) AS filing_count, sum(value) AS value_sum
FROM raw_num
GROUP BY source_file
