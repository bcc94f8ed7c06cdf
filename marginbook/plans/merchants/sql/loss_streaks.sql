WITH losses AS (
    SELECT merchant, period, month, sum(direct_margin) AS margin
    FROM postings WHERE period IN (SELECT period FROM calendar) AND merchant IS NOT NULL
    GROUP BY ALL HAVING margin < 0
),
starts AS (
    SELECT * FROM losses AS l
    WHERE NOT EXISTS (FROM losses AS earlier WHERE earlier.merchant = l.merchant AND earlier.month = l.month - 1)
)
SELECT l.merchant, s.period AS first_period, max(l.period) AS last_period, count(*)::INT AS months,
    sum(l.margin) AS direct_margin, max(l.period) = 202608 AS ongoing
FROM losses AS l ASOF JOIN starts AS s ON l.merchant = s.merchant AND l.month >= s.month
GROUP BY ALL HAVING months >= 3
