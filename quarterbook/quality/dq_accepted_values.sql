-- Values outside each coded column's list.
WITH offending(table_name, column_name, bad_value) AS (
    SELECT 'raw_pre', 'stmt', stmt::VARCHAR FROM raw_pre
        WHERE stmt NOT IN ('BS', 'IS', 'CF', 'EQ', 'CI', 'UN', 'CP', 'SI')
    UNION ALL
    SELECT 'raw_pre', 'inpth', inpth::VARCHAR FROM raw_pre
        WHERE inpth NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_sub', 'wksi', wksi::VARCHAR FROM raw_sub
        WHERE wksi NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_sub', 'prevrpt', prevrpt::VARCHAR FROM raw_sub
        WHERE prevrpt NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_sub', 'detail', detail::VARCHAR FROM raw_sub
        WHERE detail NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_sub', 'fp', fp::VARCHAR FROM raw_sub
        WHERE fp NOT IN ('FY', 'Q1', 'Q2', 'Q3', 'Q4', 'H1', 'H2', 'M9', 'T1', 'T2', 'T3', 'M8',
                            'CY')
    UNION ALL
    SELECT 'raw_tag', 'custom', custom::VARCHAR FROM raw_tag
        WHERE custom NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_tag', 'abstract', abstract::VARCHAR FROM raw_tag
        WHERE abstract NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_tag', 'iord', iord::VARCHAR FROM raw_tag
        WHERE iord NOT IN ('I', 'D')
    UNION ALL
    SELECT 'raw_tag', 'crdr', crdr::VARCHAR FROM raw_tag
        WHERE crdr NOT IN ('C', 'D')
    UNION ALL
    SELECT 'raw_tag', 'datatype', datatype::VARCHAR FROM raw_tag
        WHERE datatype NOT IN ('monetary', 'shares', 'perShare', 'percent', 'integer', 'decimal', 'area', 'pure', 'mass',
                                  'monetaryPerVolume')
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
