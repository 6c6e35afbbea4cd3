-- Standard tags that differ between consecutive versions.
WITH definitions AS (
    SELECT version, tag, datatype, iord, crdr, tlabel FROM raw_tag
    WHERE custom = 0 AND tag IS NOT NULL AND version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version, tag ORDER BY
        source_file DESC NULLS LAST, datatype DESC NULLS LAST, iord DESC NULLS LAST, crdr DESC NULLS LAST,
        tlabel DESC NULLS LAST) = 1
),
steps AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS previous_version
    FROM (SELECT DISTINCT version FROM definitions) QUALIFY previous_version IS NOT NULL
),
tags AS (
    SELECT DISTINCT s.version, d.tag, s.previous_version
    FROM steps s JOIN definitions d ON d.version IN (s.version, s.previous_version)
)
SELECT t.version, t.tag, t.previous_version,
       CASE WHEN o.tag IS NULL THEN 'added' WHEN n.tag IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       [name FOR name IN [CASE WHEN n.crdr IS DISTINCT FROM o.crdr THEN 'crdr' END,
                          CASE WHEN n.datatype IS DISTINCT FROM o.datatype THEN 'datatype' END,
                          CASE WHEN n.iord IS DISTINCT FROM o.iord THEN 'iord' END,
                          CASE WHEN n.tlabel IS DISTINCT FROM o.tlabel THEN 'tlabel' END]
        IF name IS NOT NULL AND n.tag = o.tag] AS changed_columns
FROM tags t
LEFT JOIN definitions n ON n.version = t.version AND n.tag = t.tag
LEFT JOIN definitions o ON o.version = t.previous_version AND o.tag = t.tag
WHERE change_type <> 'changed' OR len(changed_columns) > 0
