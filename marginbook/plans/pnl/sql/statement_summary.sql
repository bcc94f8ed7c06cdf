SELECT period, source, segment,
    sum(CASE WHEN line_code LIKE '1.%' THEN gross_margin ELSE 0 END) AS acquiring_result,
    sum(CASE WHEN line_code LIKE '2.%' THEN gross_margin ELSE 0 END) AS processing_result,
    sum(CASE WHEN line_code LIKE '3.%' THEN gross_margin ELSE 0 END) AS other_services_result,
    sum(gross_margin) AS gross_margin,
    sum(gross_margin + affiliation_cost) AS gross_margin_ex_affiliation,
    sum(contribution_margin) AS contribution_margin,
    sum(contribution_margin + affiliation_cost) AS contribution_margin_ex_affiliation,
    sum(direct_margin) AS direct_margin,
    sum(direct_margin + affiliation_cost) AS direct_margin_ex_affiliation,
    sign(sum(CASE WHEN line_code = 'volume_consolidated' THEN amount ELSE 0 END))::INT AS sign_volume,
    sign(sum(CASE WHEN line_code = 'txns_consolidated' THEN amount ELSE 0 END))::INT AS sign_txns,
    sign(sum(COLUMNS('^(revenue|.*_margin)$')))::INT AS 'sign_\1'
FROM postings WHERE period = 202608
GROUP BY ALL
