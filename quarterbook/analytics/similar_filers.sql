-- Companies with nearly the same tags, by counting the overlap of all pairs.
WITH members AS (
    SELECT cik, tag, count(*) OVER (PARTITION BY cik) AS size
    FROM (SELECT DISTINCT cik, tag FROM raw_pre JOIN raw_sub USING (source_file, adsh)
          WHERE cik IS NOT NULL AND tag IS NOT NULL)
)
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.tag = b.tag AND a.cik < b.cik
GROUP BY a.cik, b.cik, a.size, b.size
HAVING 10 * count(*) >= 9 * (a.size + b.size - count(*))
