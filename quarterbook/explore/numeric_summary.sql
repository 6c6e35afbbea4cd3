-- Exact statistics of every numeric column. A row of nulls keeps the columns of an empty table in the result.
WITH cells AS (
    SELECT 'raw_num' AS table_name,
           unnest(['ddate', 'qtrs', 'value']) AS column_name,
           unnest([ddate::DOUBLE, qtrs::DOUBLE, value::DOUBLE]) AS cell
    FROM (FROM raw_num UNION ALL BY NAME SELECT NULL AS source_file)
    UNION ALL
    SELECT 'raw_pre' AS table_name,
           unnest(['report', 'line', 'inpth', 'negating']) AS column_name,
           unnest([report::DOUBLE, line::DOUBLE, inpth::DOUBLE, negating::DOUBLE]) AS cell
    FROM (FROM raw_pre UNION ALL BY NAME SELECT NULL AS source_file)
    UNION ALL
    SELECT 'raw_sub' AS table_name,
           unnest(['cik', 'sic', 'ein', 'changed', 'wksi', 'fye', 'period', 'fy', 'filed', 'prevrpt', 'detail', 'nciks'])
               AS column_name,
           unnest([cik::DOUBLE, sic::DOUBLE, ein::DOUBLE, changed::DOUBLE, wksi::DOUBLE, fye::DOUBLE, period::DOUBLE,
                   fy::DOUBLE, filed::DOUBLE, prevrpt::DOUBLE, detail::DOUBLE, nciks::DOUBLE]) AS cell
    FROM (FROM raw_sub UNION ALL BY NAME SELECT NULL AS source_file)
    UNION ALL
    SELECT 'raw_tag' AS table_name,
           unnest(['custom', 'abstract']) AS column_name,
           unnest([custom::DOUBLE, abstract::DOUBLE]) AS cell
    FROM (FROM raw_tag UNION ALL BY NAME SELECT NULL AS source_file)
)
SELECT table_name, column_name, count(cell) AS value_count, avg(cell) AS mean, stddev_samp(cell) AS std,
       min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50,
       quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM cells
GROUP BY ALL
