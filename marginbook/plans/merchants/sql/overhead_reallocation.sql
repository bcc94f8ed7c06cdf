WITH merchants AS (
    SELECT segment, merchant, sum(volume) FILTER (line_code = '') AS volume, sum(allocated_expenses) AS booked,
        round(sum(sum(allocated_expenses)) OVER (PARTITION BY segment) * 100)::HUGEINT AS pool
    FROM postings WHERE period = 202608
    GROUP BY segment, merchant
),
shares AS (
    SELECT *, abs(pool) * (volume * 10000)::HUGEINT AS claim,
        (sum(volume) OVER (PARTITION BY segment) * 10000)::HUGEINT AS whole,
        claim // whole AS cents, claim % whole AS remainder
    FROM merchants WHERE merchant IS NOT NULL AND volume > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY remainder DESC, merchant) AS place,
        abs(pool) - sum(cents) OVER (PARTITION BY segment) AS spare
    FROM shares
)
SELECT segment, merchant, volume, booked,
    (sign(pool) * (cents + (place <= spare)::INT))::DECIMAL(38, 0) * 0.01 AS allocated
FROM ranked
