-- One row of key figures per filing.
WITH filings AS (
    SELECT DISTINCT source_file, adsh, cik, period FROM raw_sub
    WHERE adsh IS NOT NULL AND cik IS NOT NULL AND period IS NOT NULL
),
figures AS (
    SELECT f.*, tag, qtrs, value,
           max(qtrs) FILTER (tag = 'TotalRevenue' AND qtrs BETWEEN 1 AND 4)
               OVER (PARTITION BY f.source_file, f.adsh, cik, period) AS span
    FROM filings f LEFT JOIN raw_num n
      ON n.source_file = f.source_file AND n.adsh = f.adsh AND ddate = period AND uom = 'USD'
     AND segments IS NULL AND coreg IS NULL AND value IS NOT NULL
),
wide AS (
    SELECT source_file, adsh, cik, period,
           max(value) FILTER (tag = 'TotalAssets' AND qtrs = 0) AS assets,
           max(value) FILTER (tag = 'TotalLiabilities' AND qtrs = 0) AS liabilities,
           max(value) FILTER (tag = 'TotalEquity' AND qtrs = 0) AS equity,
           max(span) AS flow_qtrs,
           max(value) FILTER (tag = 'TotalRevenue' AND qtrs = span) AS revenue,
           max(value) FILTER (tag = 'NetResult' AND qtrs = span) AS net_result,
           max(value) FILTER (tag = 'OperatingCashFlow' AND qtrs = span) AS operating_cash
    FROM figures GROUP BY ALL
)
SELECT *, net_result::DOUBLE / nullif(revenue, 0)::DOUBLE AS net_margin,
       liabilities::DOUBLE / nullif(assets, 0)::DOUBLE AS debt_ratio
FROM wide
