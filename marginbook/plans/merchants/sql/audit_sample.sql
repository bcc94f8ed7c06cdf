WITH stretches AS (
    SELECT *, sum(weight) OVER (PARTITION BY segment ORDER BY merchant) AS upto,
        sum(weight) OVER (PARTITION BY segment) AS whole
    FROM (
        SELECT segment, merchant, abs(sum(net_commission)) AS weight
        FROM detail WHERE period = 202608 AND merchant IS NOT NULL
        GROUP BY ALL
    )
)
SELECT segment, merchant, weight, count(*)::INT AS hits
FROM stretches, (SELECT unnest(range(1, 50, 2))::INT AS fiftieths)
WHERE (upto - weight) * 50 < whole * fiftieths AND whole * fiftieths <= upto * 50
GROUP BY ALL
