WITH sums AS (
    SELECT merchant, month, measure, sum(value) AS amount
    FROM entries WHERE merchant IS NOT NULL AND period IN (SELECT period FROM calendar)
    GROUP BY ALL
),
billed AS (
    FROM sums WHERE amount > 0 AND regexp_full_match(measure, 'rev_rental_[12]|rev_maintenance_[123]|rev_menbership')
),
unbilled AS (
    SELECT merchant, measure, month, coalesce(amount, 0) AS amount,
        month - row_number() OVER (PARTITION BY merchant, measure ORDER BY month) AS run
    FROM (SELECT merchant, month FROM sums WHERE measure = 'status' AND amount > 0)
    JOIN (SELECT DISTINCT merchant, measure FROM billed) USING (merchant)
    LEFT JOIN sums USING (merchant, measure, month)
    WHERE coalesce(amount, 0) <= 0
),
gaps AS (
    SELECT merchant, measure, min(month) AS first_month, count(*)::INT AS months, sum(amount) AS booked
    FROM unbilled GROUP BY merchant, measure, run
)
SELECT g.merchant, g.measure, c.period AS first_period, g.months,
    quantile_disc(b.amount, 0.5)::DECIMAL(38, 6) AS usual_amount,
    (usual_amount * g.months - g.booked)::DECIMAL(38, 6) AS missed_income,
    count(n.month) > 0 AS resumed
FROM gaps AS g
JOIN calendar AS c ON c.month = g.first_month
JOIN billed AS b ON (b.merchant, b.measure) = (g.merchant, g.measure) AND g.first_month - b.month BETWEEN 1 AND 3
LEFT JOIN billed AS n ON (n.merchant, n.measure, n.month) = (g.merchant, g.measure, g.first_month + g.months)
GROUP BY g.merchant, g.measure, c.period, g.months, g.booked
HAVING count(*) = 3
