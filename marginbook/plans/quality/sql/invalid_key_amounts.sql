SELECT period, measure, sum(value)::DECIMAL(38, 8) AS amount, count(*) AS filled_rows
FROM entries WHERE merchant IS NULL AND source IS DISTINCT FROM 'SUB'
GROUP BY ALL HAVING amount <> 0
