SELECT period, source, merchant,
    sum(volume) FILTER (line_code = '') AS volume, sum(txns) FILTER (line_code = '') AS txns,
    sum(COLUMNS('^(revenue|operating_cost|.*_expenses|.*_margin)$'))
FROM postings WHERE period BETWEEN 202309 AND 202608
GROUP BY ALL
