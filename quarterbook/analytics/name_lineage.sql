-- The present name behind each former one, walking back from the names that were kept.
WITH RECURSIVE renamings AS (
    SELECT translate(trim(former, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS former_name,
           translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS later, filed
    FROM raw_sub WHERE filed IS NOT NULL
),
pointers AS (
    SELECT former_name, first(later ORDER BY filed DESC, later) AS next_name
    FROM renamings WHERE former_name <> '' AND later <> '' AND former_name <> later GROUP BY former_name
),
resolved(former_name, current_name, hops) AS (
    SELECT former_name, next_name, 1 FROM pointers WHERE next_name NOT IN (SELECT former_name FROM pointers)
    UNION ALL
    SELECT p.former_name, current_name, hops + 1 FROM pointers p JOIN resolved r ON p.next_name = r.former_name
)
SELECT former_name, next_name, current_name, hops, current_name IS NULL AS cyclic
FROM pointers LEFT JOIN resolved USING (former_name)
