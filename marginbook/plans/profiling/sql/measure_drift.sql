WITH totals AS (
    SELECT c.period, source, measure,
        sum(CASE WHEN e.month = c.month THEN value ELSE 0 END)::DECIMAL(38, 8) AS total,
        sum(CASE WHEN e.month < c.month THEN value ELSE 0 END)::DECIMAL(38, 8) AS previous_total
    FROM calendar AS c JOIN entries AS e ON e.month BETWEEN c.month - 1 AND c.month
    WHERE c.period > 202309
    GROUP BY ALL
)
SELECT period, source, measure,
    CASE
        WHEN previous_total = 0 AND total <> 0 THEN 'APPEARED'
        WHEN total = 0 AND previous_total <> 0 THEN 'VANISHED'
        WHEN sign(total) * sign(previous_total) < 0 THEN 'SIGN_FLIP'
        WHEN abs(total) > 2 * abs(previous_total) THEN 'JUMP'
        WHEN 2 * abs(total) < abs(previous_total) THEN 'DROP'
    END AS finding,
    total, previous_total
FROM totals WHERE finding IS NOT NULL
