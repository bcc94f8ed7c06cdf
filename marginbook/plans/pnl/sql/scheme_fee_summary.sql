SELECT period, source, segment,
    sum(CASE WHEN line_code = '' AND source IS NOT NULL THEN volume ELSE 0 END) AS volume,
    sum(CASE WHEN line_code = '' AND source IS NOT NULL THEN txns ELSE 0 END) AS txns,
    sum(CASE WHEN line_code = '' AND source IS NOT NULL THEN gross_commission ELSE 0 END) AS gross_commission,
    sum(CASE WHEN line_code = '' AND source IS NOT NULL THEN net_commission ELSE 0 END) AS net_commission,
    sum(fees) AS acquiring_fees,
    sum(CASE WHEN regexp_matches(line_code, '^2\.2\.[123](\.|$)') THEN amount ELSE 0 END) AS push_fees
FROM postings
WHERE period BETWEEN 202401 AND 202608 AND source IS DISTINCT FROM 'SUB'
GROUP BY ALL
