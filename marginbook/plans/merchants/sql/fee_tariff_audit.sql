-- Amounts are whole millionths and rates whole hundred-millionths, so that all arithmetic is exact.
WITH charged AS (
    SELECT row_id, period, measure, (value * 1000000)::HUGEINT AS charge FROM entries
    WHERE period BETWEEN 202401 AND 202608 AND source IS DISTINCT FROM 'SUB'
        AND starts_with(measure, 'fee_') AND value > 0
),
bases AS (
    SELECT row_id, measure AS basis, (value * 1000000)::HUGEINT AS base,
        list_position(['volume', 'txns', 'volume_foreign', 'vas_volume'], measure) AS place
    FROM detail_values WHERE place > 0 AND value > 0
),
tested AS (
    SELECT *, (units * base + 5000000000) // 10000000000 * 100 AS expected,
        abs(charge - expected) <= 10000 OR 100 * abs(charge - expected) <= expected AS fits
    FROM (
        SELECT *,
            quantile_disc((charge * 200000000 + base) // (2 * base), 0.5)
                OVER (PARTITION BY period, measure, basis) AS units
        FROM charged JOIN bases USING (row_id)
    )
),
tariffs AS (
    SELECT period, measure, basis, units::DECIMAL(29, 0) * 0.00000001 AS rate, count(*) FILTER (fits) AS fitting,
        count(*) FILTER (NOT fits AND charge > expected) AS overcharges,
        coalesce(sum(charge - expected) FILTER (NOT fits AND charge > expected), 0)::DECIMAL(30, 0) * 0.000001 AS excess
    FROM tested GROUP BY period, measure, basis, place, units
    HAVING 2 * fitting > count(*)
    QUALIFY row_number() OVER (PARTITION BY period, measure ORDER BY fitting DESC, place) = 1
)
SELECT period, measure, charges, basis, rate::DECIMAL(38, 8) AS rate, fitting, overcharges,
    excess::DECIMAL(38, 6) AS excess
FROM (SELECT period, measure, count(*) AS charges FROM charged GROUP BY ALL) LEFT JOIN tariffs USING (period, measure)
