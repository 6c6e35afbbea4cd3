-- The hundred newest reported values.
SELECT row_number() OVER (ORDER BY ddate DESC NULLS LAST,
       adsh NULLS FIRST, tag NULLS FIRST, version NULLS FIRST, qtrs NULLS FIRST, uom NULLS FIRST,
       segments NULLS FIRST, coreg NULLS FIRST, value NULLS FIRST, footnote NULLS FIRST, source_file NULLS FIRST
       )::INTEGER AS position, *
FROM raw_num
QUALIFY position <= 100
