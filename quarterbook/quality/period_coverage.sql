-- Which of the four files have landed in each quarter.
WITH deliveries AS (
    SELECT source_file, delivery_id, list(DISTINCT file_name) AS names FROM tsv_lines GROUP BY ALL
),
quarters AS (
    SELECT source_file, coalesce(flatten(list(names)), []) AS names, count(delivery_id) AS delivery_count,
           count(*) FILTER (list_has_all(names, ['num.txt', 'pre.txt', 'sub.txt', 'tag.txt'])) AS complete_deliveries
    FROM (SELECT source_file FROM tsv_lines UNION SELECT source_file FROM zip_archives)
    LEFT JOIN deliveries USING (source_file)
    GROUP BY source_file
)
SELECT source_file,
       [f FOR f IN ['num.txt', 'pre.txt', 'sub.txt', 'tag.txt'] IF list_contains(names, f)] AS present,
       [f FOR f IN ['num.txt', 'pre.txt', 'sub.txt', 'tag.txt'] IF NOT list_contains(names, f)] AS missing,
       len(missing) = 0 AS complete, delivery_count, complete_deliveries
FROM quarters
