WITH cohorts AS (
    SELECT merchant, (year(min(joined_on)) * 100 + month(min(joined_on)))::INT AS cohort FROM listed GROUP BY merchant
)
SELECT *, sum(direct_margin) OVER (PARTITION BY cohort ORDER BY age) AS running_margin
FROM (
    SELECT cohort, month - (cohort // 100 * 12 + cohort % 100) AS age, count(DISTINCT merchant) AS merchants,
        sum(affiliation_cost) AS affiliation_cost, sum(direct_margin) AS direct_margin
    FROM postings JOIN cohorts USING (merchant)
    WHERE cohort >= 202309 AND period BETWEEN cohort AND 202608 AND month IS NOT NULL
    GROUP BY 1, 2
)
