-- Amounts are whole millionths. An account is written as text, so that its null parts match.
WITH effects AS (
    SELECT period, source, merchant, to_json([period::TEXT, source, merchant::TEXT])::TEXT AS account,
        replace(coalesce(measure, ''), 'rev_menbership', 'rev_membership') AS measure,
        (sum(revenue) * 1000000)::HUGEINT AS revenue, (sum(direct_margin) * 1000000)::HUGEINT AS margin
    FROM postings WHERE period BETWEEN 202605 AND 202608 GROUP BY ALL
),
terminals AS (
    SELECT DISTINCT to_json([period::TEXT, source, merchant::TEXT])::TEXT AS account, terminal
    FROM terminal_rows WHERE side = 'RIGHT'
),
sizes AS (
    SELECT to_json([period::TEXT, source, merchant::TEXT])::TEXT AS account, terminal, measure,
        (abs(sum(value)) * 1000000)::HUGEINT AS size
    FROM terminal_entries WHERE side = 'RIGHT' GROUP BY ALL
),
weighed AS (
    SELECT e.*, t.terminal,
        CASE
            WHEN sum(own.size) OVER effect > 0 THEN coalesce(own.size, 0)
            WHEN sum(traded.size) OVER effect > 0 THEN coalesce(traded.size, 0)
            ELSE 1
        END AS weight
    FROM effects AS e
    LEFT JOIN terminals AS t ON t.account = e.account
    LEFT JOIN sizes AS own
        ON own.account = e.account AND own.measure = e.measure AND own.terminal IS NOT DISTINCT FROM t.terminal
    LEFT JOIN (FROM sizes WHERE measure = 'volume') AS traded
        ON traded.account = e.account AND traded.terminal IS NOT DISTINCT FROM t.terminal
    WINDOW effect AS (PARTITION BY e.account, e.measure)
),
shares AS (
    SELECT *, revenue * weight // (100 * sum(weight) OVER effect) * 100 AS revenue_share,
        margin * weight // (100 * sum(weight) OVER effect) * 100 AS margin_share,
        (row_number() OVER (PARTITION BY account, measure ORDER BY weight DESC, terminal NULLS FIRST) = 1)::INT
            AS heaviest
    FROM weighed WINDOW effect AS (PARTITION BY account, measure)
)
SELECT period, source, merchant, terminal,
    (sum(revenue)::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6) AS revenue,
    (sum(margin)::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6) AS direct_margin
FROM (
    SELECT period, source, merchant, terminal,
        revenue_share + heaviest * (revenue - sum(revenue_share) OVER effect) AS revenue,
        margin_share + heaviest * (margin - sum(margin_share) OVER effect) AS margin
    FROM shares WINDOW effect AS (PARTITION BY account, measure)
)
GROUP BY ALL
