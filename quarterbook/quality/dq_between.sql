-- Rows with a number outside its range.
SELECT 'raw_num' AS table_name, 'qtrs' AS column_name, source_file, adsh, qtrs::BIGINT AS bad_value
FROM raw_num WHERE qtrs < 0
UNION ALL
SELECT 'raw_sub' AS table_name, 'sic' AS column_name, source_file, adsh, sic::BIGINT AS bad_value
FROM raw_sub WHERE sic NOT BETWEEN 100 AND 9999
UNION ALL
SELECT 'raw_sub' AS table_name, 'fy' AS column_name, source_file, adsh, fy::BIGINT AS bad_value
FROM raw_sub WHERE fy NOT BETWEEN 1900 AND 2100
UNION ALL
SELECT 'raw_sub' AS table_name, 'nciks' AS column_name, source_file, adsh, nciks::BIGINT AS bad_value
FROM raw_sub WHERE nciks < 1
