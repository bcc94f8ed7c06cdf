WITH monthly AS (
    SELECT year, month, source, segment, sum(direct_margin) AS margin
    FROM postings WHERE period IN (SELECT period FROM calendar)
    GROUP BY ALL
)
SELECT c.period, source, segment,
    sum(CASE WHEN m.month = c.month THEN margin ELSE 0 END) AS direct_margin,
    sum(CASE WHEN m.year = c.period // 100 AND m.month <= c.month THEN margin ELSE 0 END) AS year_to_date,
    sum(CASE WHEN m.month BETWEEN c.month - 11 AND c.month THEN margin ELSE 0 END) AS trailing_year,
    sum(CASE WHEN m.month = c.month - 12 THEN margin WHEN c.period >= 202409 THEN 0 END) AS year_before
FROM calendar AS c, monthly AS m
GROUP BY ALL
