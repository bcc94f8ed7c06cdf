SELECT side, period, source, measure,
    if((side, measure) IN (('LEFT', 'cost_transfers'), ('RIGHT', 'cost_mailing')), 0, sum(value)) AS total
FROM (
    SELECT * FROM (SELECT DISTINCT side, period, source FROM terminal_rows), (SELECT measure FROM terminal_measures)
)
LEFT JOIN terminal_entries USING (side, period, source, measure)
WHERE period = 202608 AND source = 'CORE'
GROUP BY 1, 2, 3, 4
