WITH merchants AS (
    SELECT segment, merchant,
        sum(volume * (period = 202508)::INT) AS v0, sum(net_commission * (period = 202508)::INT) AS c0,
        sum(volume * (period = 202608)::INT) AS v1, sum(net_commission * (period = 202608)::INT) AS c1
    FROM detail WHERE period IN (202508, 202608) AND merchant IS NOT NULL
    GROUP BY ALL
),
effects AS (
    SELECT *, (c0 * 10000)::HUGEINT * ((v1 - v0) * 10000)::HUGEINT AS numerator, (v0 * 1000000)::HUGEINT AS denominator,
        CASE WHEN v0 > 0 AND v1 > 0
            THEN (sign(numerator) * ((2 * abs(numerator) + denominator) // (2 * denominator)))::DECIMAL(38, 0) * 0.01
        END AS by_volume
    FROM merchants
)
SELECT segment, sum(c0) AS previous_commission,
    sum(CASE WHEN v0 <= 0 AND v1 > 0 THEN c1 - c0 ELSE 0 END) AS new_effect,
    sum(CASE WHEN v0 > 0 AND v1 <= 0 THEN c1 - c0 ELSE 0 END) AS lost_effect,
    sum(coalesce(by_volume, 0))::DECIMAL(38, 6) AS volume_effect,
    sum(coalesce(c1 - c0 - by_volume, 0)) AS price_effect,
    sum(CASE WHEN v0 <= 0 AND v1 <= 0 THEN c1 - c0 ELSE 0 END) AS other_effect,
    sum(c1) AS current_commission
FROM effects GROUP BY segment
