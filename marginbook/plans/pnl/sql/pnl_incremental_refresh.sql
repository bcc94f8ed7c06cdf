SELECT period, source, segment, count(*) FILTER (line_code = '') AS detail_rows, sum(COLUMNS('^(revenue|.*_margin)$')),
    period IN (
        SELECT period FROM detail WHERE period IS NOT NULL AND epoch_us(loaded_at) >= epoch_us(TIMESTAMP '2026-09-01')
    ) AS refreshed
FROM postings WHERE period BETWEEN 202309 AND 202608
GROUP BY 1, 2, 3
