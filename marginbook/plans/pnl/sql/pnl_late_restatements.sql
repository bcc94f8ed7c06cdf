SELECT period, source, segment,
    count(*) FILTER (late AND line_code = '') AS late_rows,
    max(loaded_utc) FILTER (late) AS last_loaded_at,
    sum(CASE WHEN late THEN 0 ELSE direct_margin END) AS margin_at_close,
    sum(direct_margin) AS margin_now,
    margin_now - margin_at_close AS restatement
FROM (
    SELECT *, make_timestamp(epoch_us(loaded_at)) AS loaded_utc,
        loaded_utc >= make_date(c.month // 12, c.month % 12 + 1, 7) AS late
    FROM postings JOIN calendar AS c USING (period)
)
GROUP BY 1, 2, 3 HAVING late_rows > 0
