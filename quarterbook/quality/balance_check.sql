-- Whether assets equal liabilities plus equity.
WITH balances AS (
    SELECT source_file, adsh, ddate, uom, max(value) FILTER (tag = 'TotalAssets') AS assets,
           max(value) FILTER (tag = 'TotalLiabilities') AS liabilities,
           max(value) FILTER (tag = 'TotalEquity') AS equity
    FROM raw_num
    WHERE tag IN ('TotalAssets', 'TotalLiabilities', 'TotalEquity') AND qtrs = 0 AND segments IS NULL AND coreg IS NULL
      AND adsh IS NOT NULL AND ddate IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT *, assets - liabilities - equity AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'balanced' ELSE 'unbalanced' END
           AS status
FROM balances
