WITH merchants AS (
    SELECT period, source, merchant,
        count(*) FILTER (abs(difference) > 0.01) AS own_breaks,
        coalesce(sum(abs(difference)) FILTER (abs(difference) > 0.01), 0) AS size
    FROM merchant_pairs
    WHERE period = 202608 AND paired AND source IS NOT NULL AND merchant IS NOT NULL
    GROUP BY ALL
)
SELECT period, source, CASE WHEN source = 'SUB' THEN '10.SUB' ELSE code_segment END AS segment,
    count(*) AS merchants, count(*) FILTER (own_breaks = 0) AS agreeing_merchants,
    sum(own_breaks)::BIGINT AS breaks, sum(size)::DECIMAL(38, 6) AS absolute_difference
FROM merchants LEFT JOIN by_code USING (merchant)
GROUP BY ALL
