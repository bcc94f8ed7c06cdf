SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS offsets, count(DISTINCT merchant) AS merchants,
    sum(abs(a.difference)) AS moved_amount
FROM breaks AS a JOIN breaks AS b USING (period, source, merchant, status, paired)
WHERE paired AND status = 'DIFFERENT' AND a.measure < b.measure AND a.difference + b.difference = 0
GROUP BY ALL
