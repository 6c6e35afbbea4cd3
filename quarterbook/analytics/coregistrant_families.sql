-- Corporate families, by following every link to the end.
WITH RECURSIVE links AS (
    SELECT cik AS a, piece::BIGINT AS b FROM raw_sub, unnest(string_split(aciks, ' ')) AS t(piece)
    WHERE cik IS NOT NULL AND regexp_full_match(piece, '[0-9]{1,18}')
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(cik, other) AS (
    (SELECT cik, cik FROM raw_sub WHERE cik IS NOT NULL UNION SELECT b, b FROM links)
    UNION
    SELECT cik, b FROM reach JOIN edges ON a = other
)
SELECT cik, min(other) AS family_id, count(*) AS family_size,
       cik IN (SELECT cik FROM raw_sub WHERE cik IS NOT NULL) AS has_filed
FROM reach
GROUP BY cik
