SELECT merchant, row_number() OVER ranking AS place,
    (10 * (row_number() OVER ranking - 1) // count(*) OVER () + 1)::INT AS decile,
    direct_margin, sum(direct_margin) OVER ranking AS running_margin
FROM (
    SELECT merchant, sum(direct_margin) AS direct_margin
    FROM postings WHERE period BETWEEN 202509 AND 202608 AND merchant IS NOT NULL
    GROUP BY merchant
)
WINDOW ranking AS (ORDER BY direct_margin DESC, merchant)
