-- Figures that a filing reports more than once.
SELECT source_file, adsh, tag, version, ddate, qtrs, uom, segments, coreg, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) > 1 AS conflicting
FROM raw_num
GROUP BY ALL
HAVING count(*) > 1
