SELECT measure, min(side) AS side, count(*) AS profile_rows, sum(amount)::DECIMAL(38, 8) AS total
FROM (
    SELECT 'DETAIL_ONLY' AS side, replace(measure, 'rev_menbership', 'rev_membership') AS measure, amount
    FROM detail_profile WHERE period = 202608
    UNION ALL
    SELECT 'MIGRATED_ONLY', measure, sum(value)
    FROM terminal_entries WHERE side = 'RIGHT' AND period = 202608 AND source IS DISTINCT FROM 'SUB'
    GROUP BY merchant, measure HAVING sum(value) <> 0
)
GROUP BY measure HAVING count(DISTINCT side) = 1
