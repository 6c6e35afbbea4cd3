-- Filing numbers on more than one row.
SELECT adsh, count(*) AS row_count, count(DISTINCT source_file) AS quarter_count,
       count(*) > count(DISTINCT source_file) AS within_quarter
FROM raw_sub
WHERE adsh IS NOT NULL
GROUP BY adsh
HAVING count(*) > 1
