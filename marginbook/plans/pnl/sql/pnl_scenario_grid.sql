WITH switches AS (
    SELECT bits & 4 > 0 AS cash_basis, bits & 2 > 0 AS with_affiliation, bits & 1 > 0 AS gross_up
    FROM (SELECT unnest(range(8)) AS bits)
),
leaves AS (
    SELECT source, segment, line_code, treatment, sum(COLUMNS('_margin$')) FROM postings WHERE period = 202608
    GROUP BY ALL
)
SELECT source, segment, cash_basis, with_affiliation, gross_up,
    sum(CASE
        WHEN (cash_basis AND treatment = 'non_cash') OR (NOT with_affiliation AND treatment = 'affiliation') THEN 0
        WHEN gross_up AND treatment = 'gross_up' THEN sign(COLUMNS('^(.*_margin)$')) * 0.000001
            * (((abs(COLUMNS('^(.*_margin)$')) * 1000000)::HUGEINT * 14035 + 6500) // 13000)::DECIMAL(38, 0)
        ELSE COLUMNS('^(.*_margin)$')
    END) AS '\1'
FROM leaves, switches
GROUP BY ALL
