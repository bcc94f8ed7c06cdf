SELECT period, measure, sum(coalesce(left_value, 0)) AS left_total, sum(coalesce(right_value, 0)) AS right_total,
    count(*) FILTER (abs(difference) > 0.01 AND status = 'DIFFERENT') AS different,
    count(*) FILTER (abs(difference) > 0.01 AND status = 'LEFT_ONLY') AS left_only,
    count(*) FILTER (abs(difference) > 0.01 AND status = 'RIGHT_ONLY') AS right_only,
    count(*) FILTER (abs(difference) > 1) AS material,
    sum(CASE WHEN abs(difference) > 0.01 THEN abs(difference) ELSE 0 END) AS absolute_difference,
    NOT paired AS expected
FROM merchant_pairs GROUP BY period, measure, paired
