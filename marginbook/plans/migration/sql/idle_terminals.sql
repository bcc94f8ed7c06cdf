WITH monthly AS (
    SELECT r.merchant, r.terminal, r.period,
        sum(CASE WHEN measure = 'txns' THEN value ELSE 0 END) AS txns,
        sum(CASE WHEN regexp_matches(measure, '^cost_(field|depreciation)_') THEN value ELSE 0 END) AS upkeep,
        sum(CASE WHEN starts_with(measure, 'rev_rental_') THEN value ELSE 0 END) AS rental
    FROM terminal_rows AS r LEFT JOIN terminal_entries USING (side, row_id)
    WHERE side = 'RIGHT' AND r.period IN (202606, 202607, 202608) AND r.merchant IS NOT NULL AND r.terminal IS NOT NULL
    GROUP BY ALL
)
SELECT merchant, terminal, sum(upkeep) AS upkeep_cost, sum(rental) AS rental_income,
    (SELECT count(*) FROM monthly WHERE merchant = m.merchant AND period = 202608 AND txns > 0) AS busy_terminals
FROM monthly AS m WHERE txns = 0
GROUP BY merchant, terminal HAVING count(*) = 3
