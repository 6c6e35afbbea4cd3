-- Per filing, what the join of values and lines drops and multiplies.
WITH lines AS (SELECT * FROM raw_pre WHERE stmt IN ('BS', 'IS', 'CF')),
counted AS (
    SELECT source_file, adsh, true AS is_value,
           (SELECT count(*) FROM lines l
            WHERE l.source_file = n.source_file AND l.adsh = n.adsh AND l.tag = n.tag) AS partners
    FROM raw_num n
    UNION ALL
    SELECT source_file, adsh, false,
           (SELECT count(*) FROM raw_num n WHERE l.source_file = n.source_file AND l.adsh = n.adsh AND l.tag = n.tag)
    FROM lines l
)
SELECT source_file, adsh, count(*) FILTER (is_value) AS value_rows, count(*) FILTER (NOT is_value) AS line_rows,
       sum(if(is_value, partners, 0))::BIGINT AS joined_rows,
       count(*) FILTER (is_value AND partners = 0) AS dropped_values,
       count(*) FILTER (is_value AND partners > 1) AS multiplied_values,
       count(*) FILTER (NOT is_value AND partners = 0) AS empty_lines
FROM counted
WHERE adsh IS NOT NULL
GROUP BY ALL
