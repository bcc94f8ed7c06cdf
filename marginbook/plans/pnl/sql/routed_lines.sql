SELECT period, source, segment, line_code, sum(amount) AS amount
FROM postings WHERE period BETWEEN 202309 AND 202608 AND starts_with(measure, 'rev_basket_')
GROUP BY ALL
