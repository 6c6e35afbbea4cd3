-- Quarters that are available as files but absent from some raw table.
WITH available AS (
    SELECT source_file, count(archive_id) AS archive_count, count(DISTINCT delivery_id) AS delivery_count,
           max(landed_at) AS last_landed_at
    FROM (SELECT source_file, archive_id, landed_at FROM zip_archives
          UNION ALL BY NAME SELECT source_file, delivery_id, landed_at FROM tsv_lines)
    GROUP BY source_file
),
gaps AS (
    SELECT source_file, 'raw_num' AS name FROM available ANTI JOIN raw_num USING (source_file)
    UNION ALL SELECT source_file, 'raw_pre' FROM available ANTI JOIN raw_pre USING (source_file)
    UNION ALL SELECT source_file, 'raw_sub' FROM available ANTI JOIN raw_sub USING (source_file)
    UNION ALL SELECT source_file, 'raw_tag' FROM available ANTI JOIN raw_tag USING (source_file)
)
SELECT source_file, list(name ORDER BY name) AS missing_tables, archive_count, delivery_count, last_landed_at
FROM available JOIN gaps USING (source_file)
GROUP BY ALL
