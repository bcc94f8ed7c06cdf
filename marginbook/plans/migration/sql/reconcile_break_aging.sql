WITH ages AS (
    SELECT *, 2026 * 12 + 8 - (period // 100 * 12 + period % 100) AS months_ago,
        row_number() OVER (PARTITION BY source, merchant, measure ORDER BY period DESC) AS latest
    FROM breaks
    WHERE paired AND source IS NOT NULL AND merchant IS NOT NULL AND period <= 202608 AND period % 100 BETWEEN 1 AND 12
)
SELECT source, merchant, measure, arg_max(difference, period) AS difference, min(period) AS open_since,
    count(*)::INT AS months_open, sum(difference) AS run_difference
FROM ages WHERE months_ago = latest - 1
GROUP BY ALL
