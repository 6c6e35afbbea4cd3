-- The final status of each delivery.
WITH arrivals AS (
    SELECT source_file, delivery_id, file_name, min(landed_at) AS arrival, count(*) AS lines
    FROM tsv_lines WHERE file_name IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt') GROUP BY ALL
),
deliveries AS (
    SELECT source_file, delivery_id, min(arrival) AS first_landed_at,
           CASE WHEN count(*) = 4 THEN max(arrival) END AS completed_at, list(file_name) AS names,
           sum(lines)::BIGINT AS line_count
    FROM arrivals GROUP BY source_file, delivery_id
)
SELECT source_file, delivery_id, first_landed_at, completed_at,
       [f FOR f IN ['num.txt', 'pre.txt', 'sub.txt', 'tag.txt'] IF NOT list_contains(names, f)] AS missing, line_count
FROM deliveries
