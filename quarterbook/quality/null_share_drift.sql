-- Each column's share of nulls against that of the quarter before.
WITH counted AS (
    SELECT source_file, 'raw_num' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE source_file))
    FROM raw_num GROUP BY source_file
    UNION ALL BY NAME
    SELECT source_file, 'raw_pre' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE source_file))
    FROM raw_pre GROUP BY source_file
    UNION ALL BY NAME
    SELECT source_file, 'raw_sub' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE source_file))
    FROM raw_sub GROUP BY source_file
    UNION ALL BY NAME
    SELECT source_file, 'raw_tag' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE source_file))
    FROM raw_tag GROUP BY source_file
), profile AS (
    SELECT source_file, table_name, column_name, row_count, row_count - filled AS null_count,
           null_count / row_count AS null_share
    FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (source_file, table_name, row_count)) INTO NAME column_name VALUE filled)
), paired AS (
    SELECT *, lag(source_file) OVER quarters AS previous_quarter, lag(null_share) OVER quarters AS previous_share,
           (null_count + lag(null_count) OVER quarters) / (row_count + lag(row_count) OVER quarters) AS pooled,
           1 / row_count + 1 / lag(row_count) OVER quarters AS scarcity
    FROM profile
    WINDOW quarters AS (PARTITION BY table_name, column_name ORDER BY source_file)
)
SELECT * EXCLUDE (pooled, scarcity),
       coalesce(abs(null_share - previous_share) > greatest(0.05, 4 * sqrt(pooled * (1 - pooled) * scarcity)), false)
           AS drifted
FROM paired
