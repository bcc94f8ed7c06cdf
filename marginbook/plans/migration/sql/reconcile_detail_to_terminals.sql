WITH detail_side AS (
    SELECT merchant, replace(measure, 'rev_menbership', 'rev_membership') AS measure, value
    FROM detail LEFT JOIN detail_values USING (row_id)
    WHERE period = 202608 AND source IS DISTINCT FROM 'SUB'
),
terminal_side AS (
    SELECT r.merchant, measure, value
    FROM terminal_rows AS r LEFT JOIN terminal_entries USING (side, row_id)
    WHERE side = 'RIGHT' AND r.period = 202608 AND r.source IS DISTINCT FROM 'SUB'
),
sums AS (
    SELECT merchant, measure, sum(value * of_detail::INT) AS a, sum(value * (NOT of_detail)::INT) AS b,
        bool_or(bool_or(of_detail)) OVER (PARTITION BY merchant) AS in_detail,
        bool_or(bool_or(NOT of_detail)) OVER (PARTITION BY merchant) AS in_terminals
    FROM (SELECT *, true AS of_detail FROM detail_side UNION ALL SELECT *, false FROM terminal_side)
    GROUP BY merchant, measure
)
SELECT merchant, measure, if(in_detail, a, NULL) AS detail_value, if(in_terminals, b, NULL) AS terminal_value,
    a - b AS difference,
    CASE WHEN NOT in_terminals THEN 'DETAIL_ONLY' WHEN NOT in_detail THEN 'MIGRATED_ONLY' ELSE 'DIFFERENT' END AS status
FROM sums
WHERE abs(a - b) > 0.01
    AND measure IN (SELECT replace(measure, 'rev_menbership', 'rev_membership') FROM detail_columns)
    AND measure IN (SELECT measure FROM terminal_measures WHERE measure <> 'cost_mailing')
