-- Taxonomy entries with the tests that they fail.
SELECT *, [name FOR name IN [
    CASE WHEN crdr NOT IN ('C', 'D') THEN 'tag_crdr' END,
    CASE WHEN datatype NOT IN ('monetary', 'shares', 'perShare', 'percent', 'integer', 'decimal', 'area', 'pure', 'mass',
                                  'monetaryPerVolume') THEN 'tag_datatype' END,
    CASE WHEN iord NOT IN ('I', 'D') THEN 'tag_iord' END,
    CASE WHEN tag IS NULL THEN 'tag_missing' END,
    CASE WHEN version IS NULL THEN 'version_missing' END
] IF name IS NOT NULL] AS failed_tests
FROM raw_tag
WHERE len(failed_tests) > 0
