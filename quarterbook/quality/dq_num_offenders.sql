-- Reported values with the tests that they fail.
WITH tested AS (
    SELECT n.*, [
        CASE WHEN n.adsh IS NULL THEN 'num_adsh_missing' END,
        CASE WHEN length(ddate::VARCHAR) <> 8 THEN 'num_date_length' END,
        CASE WHEN s.adsh IS NULL THEN 'num_orphan' END
    ] AS outcomes
    FROM raw_num n
    LEFT JOIN (SELECT DISTINCT source_file, adsh FROM raw_sub) s ON s.source_file = n.source_file AND s.adsh = n.adsh
)
SELECT * EXCLUDE (outcomes), [name FOR name IN outcomes IF name IS NOT NULL] AS failed_tests
FROM tested
WHERE len(failed_tests) > 0
