-- Rows per quarter in the four raw and the three statement tables.
WITH quarters AS (
    SELECT source_file FROM raw_num UNION SELECT source_file FROM raw_pre
    UNION SELECT source_file FROM raw_sub UNION SELECT source_file FROM raw_tag
),
statements AS (
    SELECT DISTINCT source_file, adsh, cik, name, filed, fy, fp, tag, uom, ddate, qtrs, stmt, plabel
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh) JOIN raw_pre p USING (source_file, adsh, tag)
),
stored(source_file, table_name) AS (
    SELECT source_file, 'raw_num' FROM raw_num UNION ALL SELECT source_file, 'raw_pre' FROM raw_pre
    UNION ALL SELECT source_file, 'raw_sub' FROM raw_sub UNION ALL SELECT source_file, 'raw_tag' FROM raw_tag
    UNION ALL SELECT source_file, 'balance_sheet' FROM statements WHERE stmt = 'BS'
    UNION ALL SELECT source_file, 'income_statement' FROM statements WHERE stmt = 'IS'
    UNION ALL SELECT source_file, 'cash_flow' FROM statements WHERE stmt = 'CF'
),
expected AS (
    SELECT source_file,
           unnest(['raw_num', 'raw_pre', 'raw_sub', 'raw_tag', 'balance_sheet', 'income_statement', 'cash_flow'])
               AS table_name
    FROM quarters
)
SELECT source_file, table_name, count(stored.table_name) AS row_count
FROM expected LEFT JOIN stored USING (source_file, table_name)
GROUP BY ALL
