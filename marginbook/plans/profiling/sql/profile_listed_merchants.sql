SELECT period, reporting_merchant AS merchant, measure, sum(value)::DECIMAL(38, 8) AS amount
FROM entries
WHERE source IN ('CORE', 'PROC') AND reporting_merchant IN (700000001, 700001001, 700001002, 700001003, 700001004)
GROUP BY 1, 2, 3 HAVING abs(amount) > 0.005
