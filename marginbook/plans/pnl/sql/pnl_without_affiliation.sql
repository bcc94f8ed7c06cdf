SELECT period, source, segment,
    sum(CASE WHEN line_code LIKE '3.2.%' AND treatment <> 'affiliation' THEN amount ELSE 0 END) AS other_services_cost,
    sum(CASE WHEN line_code LIKE '3.2.%' AND treatment = 'affiliation' THEN amount ELSE 0 END) AS affiliation_removed,
    sum(COLUMNS('^(.*_margin)$') * (treatment <> 'affiliation')::INT) AS '\1',
    sum(direct_margin) FILTER (treatment <> 'affiliation') > 0 AND sum(direct_margin) <= 0 AS turns_profitable
FROM postings WHERE period BETWEEN 202401 AND 202608
GROUP BY ALL
