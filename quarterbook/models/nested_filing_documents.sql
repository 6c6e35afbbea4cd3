-- Each filing's values and lines, in pages of 200.
WITH entry_numbered AS (
    SELECT source_file, adsh, struct_pack(tag, ddate, qtrs, uom, segments, coreg, value) AS item,
           row_number() OVER (PARTITION BY source_file, adsh ORDER BY
               tag NULLS FIRST, ddate NULLS FIRST, qtrs NULLS FIRST, uom NULLS FIRST, segments NULLS FIRST,
               coreg NULLS FIRST, value NULLS FIRST) AS place
    FROM raw_num
),
entry_pages AS (
    SELECT source_file, adsh, (place + 199) // 200 AS page_no, list(item ORDER BY place) AS items
    FROM entry_numbered GROUP BY ALL
),
line_numbered AS (
    SELECT source_file, adsh, struct_pack(report, line, stmt, tag, plabel) AS item,
           row_number() OVER (PARTITION BY source_file, adsh ORDER BY
               report NULLS FIRST, line NULLS FIRST, stmt NULLS FIRST, tag NULLS FIRST, plabel NULLS FIRST) AS place
    FROM raw_pre
),
line_pages AS (
    SELECT source_file, adsh, (place + 199) // 200 AS page_no, list(item ORDER BY place) AS items
    FROM line_numbered GROUP BY ALL
),
filings AS (SELECT source_file, adsh, max(name) AS company_name FROM raw_sub WHERE adsh IS NOT NULL GROUP BY ALL),
pages AS (
    SELECT source_file, adsh, 1 AS page_no FROM filings
    UNION SELECT source_file, adsh, page_no FROM entry_pages
    UNION SELECT source_file, adsh, page_no FROM line_pages
)
SELECT source_file, adsh, page_no::INTEGER AS page_no, company_name,
       coalesce(e.items, []) AS entries, coalesce(l.items, []) AS lines
FROM filings JOIN pages USING (source_file, adsh)
LEFT JOIN entry_pages e USING (source_file, adsh, page_no)
LEFT JOIN line_pages l USING (source_file, adsh, page_no)
