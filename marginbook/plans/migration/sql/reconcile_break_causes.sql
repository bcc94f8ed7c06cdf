SELECT period, measure,
    CASE
        WHEN NOT paired THEN 'EXPECTED'
        WHEN source IS NULL OR merchant IS NULL THEN 'BAD_KEY'
        WHEN status <> 'DIFFERENT' THEN 'MISSING_KEY'
        WHEN 0 IN (left_value, right_value) THEN 'ZERO_SIDE'
        WHEN right_value = -left_value THEN 'SIGN_FLIP'
        WHEN right_value = 2 * left_value THEN 'DOUBLED'
        WHEN right_value = 100 * left_value THEN 'SCALED'
        WHEN abs(difference) <= 1 THEN 'SMALL'
        ELSE 'OTHER'
    END AS cause,
    count(*) AS breaks, sum(abs(difference)) AS absolute_difference
FROM breaks GROUP BY ALL
