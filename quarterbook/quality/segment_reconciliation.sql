-- Each breakdown by segment against the reported total.
WITH own AS (
    SELECT *, [piece FOR piece IN string_split(segments, ';') IF piece <> ''] AS pieces
    FROM raw_num
    WHERE coreg IS NULL AND adsh IS NOT NULL AND tag IS NOT NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL
      AND value IS NOT NULL
),
members AS (
    SELECT source_file, adsh, tag, ddate, qtrs, uom, split_part(pieces[1], '=', 1) AS axis, pieces[1] AS piece,
           max(value) AS value
    FROM own WHERE len(pieces) = 1 AND contains(pieces[1], '=') GROUP BY ALL
),
axes AS (
    SELECT source_file, adsh, tag, ddate, qtrs, uom, axis, count(*) AS member_count, sum(value) AS member_sum
    FROM members GROUP BY ALL
),
totals AS (
    SELECT source_file, adsh, tag, ddate, qtrs, uom, max(value) AS reported_total FROM own WHERE segments IS NULL GROUP BY ALL
)
SELECT axes.*, reported_total, reported_total - member_sum AS difference
FROM axes LEFT JOIN totals USING (source_file, adsh, tag, ddate, qtrs, uom)
