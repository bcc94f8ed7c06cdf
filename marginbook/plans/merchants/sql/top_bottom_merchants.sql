WITH merchants AS (
    SELECT segment, merchant, sum(revenue) AS revenue, sum(direct_margin) AS direct_margin
    FROM postings WHERE period BETWEEN 202509 AND 202608 AND merchant IS NOT NULL
    GROUP BY ALL
)
SELECT segment, ranking, place::INT AS place, merchant, revenue, direct_margin
FROM (
    SELECT *, 'TOP' AS ranking, row_number() OVER (PARTITION BY segment ORDER BY direct_margin DESC, merchant) AS place
    FROM merchants
    UNION ALL
    SELECT *, 'BOTTOM', row_number() OVER (PARTITION BY segment ORDER BY direct_margin, merchant) FROM merchants
)
WHERE place <= 20
