WITH merchants AS (
    SELECT segment, merchant, sum(volume) AS volume,
        (sum(gross_commission) * 10000000000)::HUGEINT AS charged, (sum(volume) * 10000)::HUGEINT AS traded
    FROM detail WHERE period = 202608 AND merchant IS NOT NULL
    GROUP BY ALL HAVING sum(volume) > 0
),
rates AS (
    SELECT segment, merchant, volume,
        (sign(charged) * ((2 * abs(charged) + traded) // (2 * traded)))::DECIMAL(38, 0) * 0.01 AS rate
    FROM merchants
),
centred AS (
    SELECT *, quantile_disc(rate, 0.5) OVER (PARTITION BY segment) AS median_rate FROM rates
)
SELECT *, quantile_disc(abs(rate - median_rate), 0.5) OVER (PARTITION BY segment) AS median_deviation
FROM centred
QUALIFY abs(rate - median_rate) > 5 * median_deviation
