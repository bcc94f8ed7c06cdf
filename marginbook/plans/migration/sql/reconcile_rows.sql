WITH contents AS (
    SELECT side, row_id, string_agg(measure || '=' || value, ';' ORDER BY measure) AS content
    FROM terminal_entries WHERE paired AND value <> 0
    GROUP BY ALL
),
copies AS (
    SELECT period, source, merchant, terminal, content,
        count(*) FILTER (side = 'LEFT') AS a, count(*) FILTER (side = 'RIGHT') AS b
    FROM terminal_rows LEFT JOIN contents USING (side, row_id)
    GROUP BY ALL
)
SELECT period, source, sum(a)::BIGINT AS left_rows, sum(b)::BIGINT AS right_rows,
    sum(least(a, b))::BIGINT AS matched_rows,
    sum(greatest(a - b, 0))::BIGINT AS left_surplus, sum(greatest(b - a, 0))::BIGINT AS right_surplus
FROM copies GROUP BY ALL
