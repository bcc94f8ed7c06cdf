WITH orphans AS MATERIALIZED (
    SELECT row_number() OVER () AS orphan, *
    FROM (
        SELECT min(side) AS side, period, source, merchant, terminal FROM terminal_rows
        GROUP BY period, source, merchant, terminal HAVING count(DISTINCT side) = 1
    )
),
amounts AS (
    SELECT *, list(measure) OVER (PARTITION BY orphan) AS measures
    FROM (
        SELECT o.orphan, o.side, o.period, o.source, e.measure, round(sum(e.value), 2) AS cents
        FROM orphans AS o JOIN terminal_entries AS e
            ON e.paired AND e.period IS NOT DISTINCT FROM o.period AND e.source IS NOT DISTINCT FROM o.source
            AND e.merchant IS NOT DISTINCT FROM o.merchant AND e.terminal IS NOT DISTINCT FROM o.terminal
        GROUP BY ALL HAVING cents <> 0
    )
),
candidates AS (
    SELECT *, agreeing / in_either AS similarity
    FROM (
        SELECT a.orphan, b.orphan AS other, count(*) AS agreeing,
            len(list_distinct(any_value(a.measures) || any_value(b.measures))) AS in_either
        FROM amounts AS a JOIN amounts AS b USING (measure, cents)
        WHERE a.side <> b.side AND a.source IS NOT DISTINCT FROM b.source AND coalesce(a.period = b.period, true)
        GROUP BY a.orphan, b.orphan
    )
    WHERE agreeing >= 3 AND 5 * agreeing >= 4 * in_either
),
best AS (
    FROM candidates
    QUALIFY similarity = max(similarity) OVER (PARTITION BY orphan)
        AND count(*) OVER (PARTITION BY orphan, similarity) = 1
),
links AS (
    SELECT a.* FROM best AS a JOIN best AS b ON b.orphan = a.other AND b.other = a.orphan
)
SELECT o.side, o.period, o.source, o.merchant, o.terminal,
    CASE
        WHEN p.orphan IS NOT NULL THEN 'LINKED'
        WHEN o.orphan IN (SELECT orphan FROM candidates) THEN 'AMBIGUOUS'
        ELSE 'UNMATCHED'
    END AS status,
    p.period AS partner_period, p.merchant AS partner_merchant, p.terminal AS partner_terminal,
    l.agreeing::INT AS agreeing_measures
FROM orphans AS o LEFT JOIN links AS l ON l.orphan = o.orphan LEFT JOIN orphans AS p ON p.orphan = l.other
