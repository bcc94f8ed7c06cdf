SELECT side, period, source, merchant, terminal, measure,
    if((side, measure) IN (('LEFT', 'cost_transfers'), ('RIGHT', 'cost_mailing')), 0, sum(value)) AS total
FROM (
    SELECT DISTINCT side, period, source, merchant, terminal, measure FROM terminal_rows, terminal_measures
    WHERE period = 202608 AND source = 'CORE' AND merchant = 700000001 AND terminal = '0000000001'
)
LEFT JOIN terminal_entries USING (side, period, source, merchant, terminal, measure)
GROUP BY 1, 2, 3, 4, 5, 6
