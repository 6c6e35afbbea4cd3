-- Offenders per quarter of the nine standalone tests.
WITH quarters AS (
    SELECT source_file FROM raw_num UNION SELECT source_file FROM raw_pre
    UNION SELECT source_file FROM raw_sub UNION SELECT source_file FROM raw_tag
),
offenders(source_file, test_name) AS (
    SELECT source_file, 'num_adsh_missing' FROM raw_num WHERE adsh IS NULL
    UNION ALL SELECT source_file, 'num_date_length' FROM raw_num WHERE length(ddate::VARCHAR) <> 8
    UNION ALL SELECT source_file, 'num_orphan' FROM raw_num ANTI JOIN raw_sub USING (source_file, adsh)
    UNION ALL SELECT source_file, 'pre_duplicate' FROM raw_pre
        GROUP BY source_file, adsh, report, line HAVING count(*) > 1
    UNION ALL SELECT source_file, 'tag_crdr' FROM raw_tag
        WHERE crdr NOT IN ('C', 'D')
    UNION ALL SELECT source_file, 'tag_datatype' FROM raw_tag
        WHERE datatype NOT IN ('monetary', 'shares', 'perShare', 'percent', 'integer', 'decimal', 'area', 'pure', 'mass',
                                  'monetaryPerVolume')
    UNION ALL SELECT source_file, 'tag_iord' FROM raw_tag
        WHERE iord NOT IN ('I', 'D')
    UNION ALL SELECT source_file, 'tag_missing' FROM raw_tag
        WHERE tag IS NULL
    UNION ALL SELECT source_file, 'version_missing' FROM raw_tag
        WHERE version IS NULL
),
expected AS (
    SELECT source_file, unnest(['num_adsh_missing', 'num_date_length', 'num_orphan', 'pre_duplicate', 'tag_crdr',
                                'tag_datatype', 'tag_iord', 'tag_missing', 'version_missing']) AS test_name
    FROM quarters
)
SELECT source_file, test_name, count(offenders.test_name) AS failures
FROM expected LEFT JOIN offenders USING (source_file, test_name)
GROUP BY ALL
