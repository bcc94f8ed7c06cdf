SELECT period, source, merchant, status, count(*)::INT AS open_breaks, sum(abs(difference)) AS absolute_difference
FROM breaks WHERE paired AND source IS NOT NULL AND merchant IS NOT NULL
GROUP BY ALL
