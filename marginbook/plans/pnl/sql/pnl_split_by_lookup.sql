SELECT period, source, segment, code_segment, tax_segment,
    sum(CASE WHEN line_code = 'volume_consolidated' THEN amount ELSE 0 END) AS volume_consolidated,
    sum(COLUMNS('^(revenue|.*_margin)$')),
    sign(sum(direct_margin))::INT AS sign_direct_margin
FROM postings WHERE period = 202608
GROUP BY ALL
