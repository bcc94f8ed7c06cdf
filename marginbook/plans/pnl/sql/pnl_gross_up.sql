WITH leaves AS (
    SELECT period, source, segment, line_code, sum(amount) AS plain,
        sum(CASE WHEN treatment = 'gross_up' THEN amount ELSE 0 END) AS marked,
        sign(marked) * (((abs(marked) * 1000000)::HUGEINT * 14035 + 6500) // 13000)::DECIMAL(38, 0) * 0.000001 AS scaled
    FROM postings WHERE period = 202608
    GROUP BY 1, 2, 3, 4
)
SELECT period, source, segment, a.line_code, sum(plain) AS plain_amount, sum(plain - marked + scaled) AS grossed_amount
FROM leaves JOIN account_lines AS a ON starts_with(leaves.line_code || '.', a.line_code || '.')
WHERE kind <> 'kpi'
GROUP BY ALL HAVING plain_amount <> grossed_amount
