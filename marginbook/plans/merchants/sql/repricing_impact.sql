WITH rates AS (
    SELECT *, sign(gross) * ((20000 * abs(gross) + units) // (2 * units)) AS rate
    FROM (
        SELECT merchant, code_segment, period, month, sum(volume) AS traded, sum(net_commission) AS net,
            (sum(gross_commission) * 1000000)::HUGEINT AS gross, (sum(volume) * 1000000)::HUGEINT AS units
        FROM detail WHERE merchant IS NOT NULL AND period IN (SELECT period FROM calendar)
        GROUP BY ALL HAVING traded > 0
    )
),
compared AS (
    SELECT r.merchant, r.code_segment, r.period, max(o.rate) - min(o.rate) AS spread,
        CASE
            WHEN min(o.rate) FILTER (o.month >= r.month) >= max(o.rate) FILTER (o.month < r.month) + 5 THEN 'UP'
            WHEN max(o.rate) FILTER (o.month >= r.month) <= min(o.rate) FILTER (o.month < r.month) - 5 THEN 'DOWN'
        END AS direction,
        sum(o.traded) FILTER (o.month < r.month) AS volume_before,
        sum(o.traded) FILTER (o.month >= r.month) AS volume_after,
        sum(o.net) FILTER (o.month < r.month) AS net_commission_before,
        sum(o.net) FILTER (o.month >= r.month) AS net_commission_after
    FROM rates AS r JOIN rates AS o ON o.merchant = r.merchant AND o.month - r.month BETWEEN -3 AND 2
    GROUP BY r.merchant, r.code_segment, r.period HAVING count(*) = 6
),
matched AS (
    SELECT e.* EXCLUDE (code_segment, spread), c.volume_before AS control_before, c.volume_after AS control_after
    FROM compared AS e
    LEFT JOIN (FROM compared WHERE spread <= 4) AS c
        ON c.period = e.period AND c.code_segment IS NOT DISTINCT FROM e.code_segment
    WHERE e.direction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY e.merchant, e.period ORDER BY abs(c.volume_before - e.volume_before), c.merchant
    ) <= 5
)
SELECT *, net_commission_after - net_commission_before * control_growth AS effect
FROM (
    SELECT * EXCLUDE (control_before, control_after), count(control_before)::INT AS controls,
        sum(control_after)::DOUBLE / sum(control_before)::DOUBLE AS control_growth
    FROM matched GROUP BY ALL
)
