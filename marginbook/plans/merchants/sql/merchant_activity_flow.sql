WITH histories AS (
    SELECT merchant, list(month) AS months
    FROM (
        SELECT merchant, month FROM detail WHERE period IN (SELECT period FROM calendar) AND merchant IS NOT NULL
        GROUP BY merchant, month HAVING sum(txns) > 0
    )
    GROUP BY merchant
)
SELECT period,
    count(*) FILTER (month IN months) AS trading,
    count(*) FILTER (month = list_min(months)) AS first_time,
    count(*) FILTER (month IN months AND month - 1 IN months) AS retained,
    trading - first_time - retained AS returned,
    count(*) FILTER (month NOT IN months AND month - 1 IN months) AS lost
FROM calendar LEFT JOIN histories ON true
WHERE period > 202309
GROUP BY period
