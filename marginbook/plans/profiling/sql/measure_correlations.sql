WITH observed AS (
    SELECT count(DISTINCT merchant) AS n FROM detail WHERE period = 202608
),
sums AS (
    SELECT merchant, measure, sum(value)::DOUBLE AS x FROM entries WHERE period = 202608 AND merchant IS NOT NULL
    GROUP BY ALL HAVING x <> 0
),
used AS (
    SELECT measure, n, sum(x) AS total, sqrt(sum(x * x) - sum(x) * sum(x) / n) AS spread
    FROM sums, observed
    GROUP BY measure, n HAVING count(*) >= 10 AND (count(*) < n OR min(x) < max(x))
),
together AS (
    SELECT a.measure AS one, b.measure AS other, sum(a.x * b.x) AS product, count(*) AS shared
    FROM sums AS a JOIN sums AS b USING (merchant)
    GROUP BY ALL
)
SELECT a.measure AS measure_a, b.measure AS measure_b,
    (coalesce(product, 0) - a.total * b.total / a.n) / (a.spread * b.spread) AS correlation,
    coalesce(shared, 0) AS shared_merchants
FROM used AS a JOIN used AS b ON a.measure < b.measure
LEFT JOIN together ON one = a.measure AND other = b.measure
WHERE abs(correlation) >= 0.99
