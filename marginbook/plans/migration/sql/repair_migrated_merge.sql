WITH judged AS (
    SELECT *,
        CASE
            WHEN period <> 202608 THEN CASE WHEN bool_or(in_right) OVER same THEN 'KEPT' END
            WHEN NOT bool_or(in_right) OVER same THEN 'INSERTED'
            WHEN NOT bool_or(in_left) OVER same THEN 'DELETED'
            WHEN max(abs(left_value - right_value)) OVER same > 0.01 THEN 'UPDATED'
            ELSE 'KEPT'
        END AS action,
        CASE action WHEN 'DELETED' THEN NULL WHEN 'KEPT' THEN right_value ELSE left_value END AS value
    FROM terminal_sums
    WINDOW same AS (PARTITION BY period, source, merchant, terminal)
)
SELECT period, source, merchant, terminal, action,
    sum(value * (measure = 'volume')::INT) AS volume, sum(value) AS measure_total
FROM judged WHERE action IS NOT NULL
GROUP BY ALL
