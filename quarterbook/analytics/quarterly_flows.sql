-- Single-quarter and trailing-year flows.
WITH figures AS (
    SELECT cik, tag, ddate // 100 AS end_month, ddate // 10000 * 12 + ddate // 100 % 100 AS month, qtrs,
           last(value ORDER BY filed, adsh, value) AS value
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
    WHERE tag IN ('TotalRevenue', 'NetResult', 'OperatingCashFlow') AND uom = 'USD' AND qtrs BETWEEN 1 AND 4
      AND segments IS NULL AND coreg IS NULL AND cik IS NOT NULL AND filed IS NOT NULL AND value IS NOT NULL
      AND CASE WHEN ddate BETWEEN 10000000 AND 99999999 THEN try_strptime(ddate::VARCHAR, '%Y%m%d') END IS NOT NULL
    GROUP BY ALL
),
options AS (
    SELECT a.cik, a.tag, a.end_month, a.month, a.qtrs, if(a.qtrs = 1, a.value, a.value - b.value) AS single
    FROM figures a
    LEFT JOIN figures b ON b.cik = a.cik AND b.tag = a.tag AND b.month = a.month - 3 AND b.qtrs = a.qtrs - 1
),
quarters AS (
    SELECT cik, tag, end_month, month, first(single ORDER BY qtrs) FILTER (single IS NOT NULL) AS quarter_value,
           coalesce(min(qtrs) FILTER (single IS NOT NULL) > 1, false) AS derived
    FROM options GROUP BY ALL
)
SELECT a.cik, a.tag, a.end_month, a.quarter_value, a.derived,
       CASE WHEN count(b.quarter_value) = 4 THEN sum(b.quarter_value) END AS trailing_year
FROM quarters a JOIN quarters b ON b.cik = a.cik AND b.tag = a.tag AND a.month - b.month IN (0, 3, 6, 9)
GROUP BY a.cik, a.tag, a.end_month, a.quarter_value, a.derived
