SELECT period, source, segment,
    sum(COLUMNS('^(.*_expenses)$') * (treatment <> 'non_cash')::INT) AS '\1',
    sum((operating_expenses + allocated_expenses) * (treatment = 'non_cash')::INT) AS non_cash_removed,
    sum(COLUMNS('^(.*_margin)$') * (treatment <> 'non_cash')::INT) AS '\1'
FROM postings WHERE period BETWEEN 202401 AND 202608
GROUP BY ALL
