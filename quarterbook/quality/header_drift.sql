-- Names that are missing from a header, extra in it, or repeated.
WITH expected(file_name, wanted) AS (
    VALUES ('num.txt', ['adsh', 'tag', 'version', 'ddate', 'qtrs', 'uom', 'coreg', 'value', 'footnote']),
           ('pre.txt', ['adsh', 'report', 'line', 'stmt', 'inpth', 'rfile', 'tag', 'version', 'plabel', 'negating']),
           ('sub.txt', ['adsh', 'cik', 'name', 'sic', 'countryba', 'stprba', 'cityba', 'zipba', 'bas1', 'bas2', 'baph', 'countryma',
            'stprma', 'cityma', 'zipma', 'mas1', 'mas2', 'countryinc', 'stprinc', 'ein', 'former', 'changed', 'afs',
            'wksi', 'fye', 'form', 'period', 'fy', 'fp', 'filed', 'accepted', 'prevrpt', 'detail', 'instance', 'nciks',
            'aciks']),
           ('tag.txt', ['tag', 'version', 'custom', 'abstract', 'datatype', 'iord', 'crdr', 'tlabel', 'doc'])
),
headers AS (
    SELECT delivery_id, file_name, wanted, string_split(content, chr(9)) AS names
    FROM tsv_lines JOIN expected USING (file_name) WHERE line_no = 1
),
found AS (
    SELECT delivery_id, file_name, column_name, list_contains(wanted, column_name) AS is_wanted,
           len([n FOR n IN names IF n = column_name]) AS times, list_position(names, column_name) AS first_position
    FROM headers, unnest(list_distinct(names || wanted)) AS t(column_name)
)
SELECT delivery_id, file_name, column_name, 'missing' AS status, NULL::INTEGER AS first_position
FROM found WHERE times = 0
UNION ALL SELECT delivery_id, file_name, column_name, 'extra', first_position FROM found WHERE NOT is_wanted
UNION ALL SELECT delivery_id, file_name, column_name, 'repeated', first_position FROM found WHERE times > 1
