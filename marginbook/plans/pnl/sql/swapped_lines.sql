SELECT period, source,
    sum(CASE WHEN name = 'chargebacks' THEN amount ELSE 0 END) AS stored_chargebacks,
    sum(CASE WHEN name = 'bad_debt' THEN amount ELSE 0 END) AS stored_bad_debt,
    sum(CASE WHEN name = '4.9.1' THEN amount ELSE 0 END) AS reported_chargebacks,
    sum(CASE WHEN name = '4.9.2' THEN amount ELSE 0 END) AS reported_bad_debt
FROM (
    SELECT period, source, line_code AS name, amount FROM postings
    UNION ALL SELECT period, source, measure, value FROM entries
)
WHERE period BETWEEN 202309 AND 202608 AND name IN ('chargebacks', 'bad_debt', '4.9.1', '4.9.2')
GROUP BY ALL
