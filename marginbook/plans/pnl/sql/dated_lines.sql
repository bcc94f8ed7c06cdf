SELECT line_code, measure, first_period, last_period,
    sum(CASE WHEN period BETWEEN first_period AND last_period THEN amount ELSE 0 END) AS inside_dates,
    sum(CASE WHEN period BETWEEN first_period AND last_period THEN 0 ELSE amount END) AS outside_dates
FROM detail JOIN undated_postings USING (row_id)
WHERE period BETWEEN 202309 AND 202608 AND (first_period > 202309 OR last_period < 202608)
GROUP BY ALL
