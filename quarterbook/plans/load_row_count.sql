-- Rows per quarter in the four raw tables.
WITH stored(source_file, table_name) AS (
    SELECT source_file, 'raw_num' FROM raw_num UNION ALL SELECT source_file, 'raw_pre' FROM raw_pre
    UNION ALL SELECT source_file, 'raw_sub' FROM raw_sub UNION ALL SELECT source_file, 'raw_tag' FROM raw_tag
),
expected AS (
    SELECT source_file, unnest(['raw_num', 'raw_pre', 'raw_sub', 'raw_tag']) AS table_name
    FROM (SELECT DISTINCT source_file FROM stored)
)
SELECT source_file, table_name, count(stored.table_name) AS row_count
FROM expected LEFT JOIN stored USING (source_file, table_name)
GROUP BY ALL
