-- Rows that lack a required value.
WITH cells AS (
    SELECT 'raw_num' AS table_name, source_file, adsh AS row_ref,
           unnest(['adsh', 'tag', 'ddate', 'uom']) AS column_name,
           unnest([adsh IS NULL, tag IS NULL, ddate IS NULL, uom IS NULL]) AS cell
    FROM raw_num
    UNION ALL
    SELECT 'raw_pre' AS table_name, source_file, adsh AS row_ref,
           unnest(['adsh', 'report', 'line', 'tag', 'version']) AS column_name,
           unnest([adsh IS NULL, report IS NULL, line IS NULL, tag IS NULL, version IS NULL]) AS cell
    FROM raw_pre
    UNION ALL
    SELECT 'raw_sub' AS table_name, source_file, adsh AS row_ref,
           unnest(['adsh', 'cik', 'name', 'wksi', 'form', 'period', 'filed', 'accepted', 'prevrpt', 'detail', 'nciks',
                   'source_file']) AS column_name,
           unnest([adsh IS NULL, cik IS NULL, name IS NULL, wksi IS NULL, form IS NULL, period IS NULL, filed IS NULL,
                   accepted IS NULL, prevrpt IS NULL, detail IS NULL, nciks IS NULL, source_file IS NULL]) AS cell
    FROM raw_sub
    UNION ALL
    SELECT 'raw_tag' AS table_name, source_file, tag AS row_ref,
           unnest(['tag', 'version', 'custom', 'abstract', 'datatype', 'iord', 'tlabel']) AS column_name,
           unnest([tag IS NULL, version IS NULL, custom IS NULL, abstract IS NULL, datatype IS NULL, iord IS NULL,
                   tlabel IS NULL]) AS cell
    FROM raw_tag
)
SELECT table_name, column_name, source_file, row_ref FROM cells WHERE cell
