SELECT period, source, segment, line_code, measure, count(*) AS postings, sum(amount) AS amount
FROM postings WHERE period = 202608 AND line_code <> ''
GROUP BY ALL
