WITH gaps AS (
    SELECT row_id, 'gross' AS kind,
        coalesce(gross_commission, 0) - coalesce(list_sum([*COLUMNS('gross_split')]), 0) AS gap
    FROM numbered
    UNION ALL
    SELECT row_id, 'net', coalesce(net_commission, 0) - coalesce(list_sum([*COLUMNS('net_split')]), 0) FROM numbered
)
SELECT period, merchant, kind, count(*) AS failing_rows,
    sum(gap)::DECIMAL(38, 6) AS total_gap, max(abs(gap))::DECIMAL(38, 6) AS largest_gap
FROM gaps JOIN detail USING (row_id)
WHERE abs(gap) > 0.01
GROUP BY ALL
