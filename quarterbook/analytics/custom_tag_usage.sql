-- The share of custom tags per quarter, industry and statement.
WITH lines AS (
    SELECT source_file, adsh, sic, stmt, tag,
           EXISTS (FROM raw_tag t
                   WHERE t.source_file = p.source_file AND t.tag = p.tag AND t.version = p.version AND t.custom = 1)
               AS is_custom
    FROM raw_pre p JOIN (SELECT source_file, adsh, max(sic) AS sic FROM raw_sub GROUP BY ALL) USING (source_file, adsh)
)
SELECT source_file, sic, stmt, count(DISTINCT adsh) AS filing_count, count(*) AS line_count,
       count(*) FILTER (is_custom) AS custom_lines, count(DISTINCT tag) FILTER (is_custom) AS custom_tags,
       avg(is_custom::INTEGER) AS custom_share
FROM lines
GROUP BY ALL
