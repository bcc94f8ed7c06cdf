SELECT period, source,
    CASE
        WHEN source = 'SUB' THEN 'SUB'
        WHEN code_segment IS NOT NULL THEN 'CODE'
        WHEN tax_segment IS NOT NULL THEN 'TAX_ID'
        ELSE 'NONE'
    END AS matched_by,
    count(*) AS detail_rows, count(DISTINCT merchant) AS merchants,
    count(*) FILTER (code_segment <> tax_segment) AS disagreeing_rows, sum(volume) AS volume
FROM detail WHERE period BETWEEN 202309 AND 202608
GROUP BY ALL
