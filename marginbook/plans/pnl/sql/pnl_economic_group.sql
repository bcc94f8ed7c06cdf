SELECT period, source, segment, a.line_code, sum(p.amount) AS amount
FROM postings AS p
JOIN account_lines AS a ON starts_with(p.line_code || '.', a.line_code || '.')
WHERE period = 202608 AND economic_group = 'Zelmoq Group'
GROUP BY ALL HAVING sum(p.amount) <> 0
