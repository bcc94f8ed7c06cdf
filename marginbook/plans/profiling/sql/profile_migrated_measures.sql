SELECT period, merchant, 'lake_' || measure AS measure, sum(value)::DECIMAL(38, 8) AS amount
FROM terminal_entries WHERE side = 'RIGHT' AND period = 202608 AND source IS DISTINCT FROM 'SUB'
GROUP BY 1, 2, 3 HAVING amount <> 0
