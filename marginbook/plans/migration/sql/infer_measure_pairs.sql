WITH cents AS (
    SELECT period, source, merchant, left_column, right_column, round(left_value, 2) AS a, round(right_value, 2) AS b
    FROM merchant_pairs JOIN terminal_measures USING (measure) WHERE status = 'DIFFERENT'
),
best AS (
    SELECT l.left_column, r.right_column AS chosen, count(*) AS agreeing
    FROM (FROM cents WHERE a <> 0) AS l JOIN (FROM cents WHERE b <> 0) AS r USING (period, source, merchant)
    WHERE l.a = r.b
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY l.left_column ORDER BY agreeing DESC, chosen) = 1
)
SELECT left_column, chosen AS right_column,
    (SELECT count(*) FROM cents WHERE cents.left_column = m.left_column AND a <> 0) AS nonzero_keys,
    coalesce(agreeing, 0) AS agreeing_keys
FROM terminal_measures AS m LEFT JOIN best USING (left_column)
WHERE measure <> 'cost_transfers'
