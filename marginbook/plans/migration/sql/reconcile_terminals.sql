SELECT period, source, merchant, terminal,
    CASE
        WHEN NOT bool_or(in_right) THEN 'LEFT_ONLY' WHEN NOT bool_or(in_left) THEN 'RIGHT_ONLY' ELSE 'DIFFERENT'
    END AS status,
    count(*) FILTER (size > 0.01)::INT AS differing_measures,
    sum(size) FILTER (size > 0.01) AS absolute_difference,
    first(measure ORDER BY size DESC, measure) AS worst_measure,
    first(left_value - right_value ORDER BY size DESC, measure) AS worst_difference
FROM (SELECT *, abs(left_value - right_value) AS size FROM terminal_sums)
GROUP BY 1, 2, 3, 4 HAVING differing_measures > 0
