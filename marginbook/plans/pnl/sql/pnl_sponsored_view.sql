SELECT period, source,
    CASE WHEN source = 'SUB' THEN '10.SUB' ELSE coalesce(behind.code_segment, tax_segment) END AS segment,
    count(*) FILTER (line_code = '' AND sponsored) AS sponsored_rows,
    sum(volume) FILTER (line_code = '') AS volume,
    sum(COLUMNS('^(revenue|.*_margin)$'))
FROM postings LEFT JOIN by_code AS behind ON behind.merchant = reporting_merchant
WHERE period BETWEEN 202401 AND 202608
GROUP BY 1, 2, 3
