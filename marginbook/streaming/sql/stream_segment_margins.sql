SELECT period, source, segment, count(*) FILTER (line_code = '') AS detail_rows, sum(COLUMNS('^(revenue|.*_margin)$'))
FROM postings WHERE period BETWEEN 202309 AND 202608
GROUP BY ALL
