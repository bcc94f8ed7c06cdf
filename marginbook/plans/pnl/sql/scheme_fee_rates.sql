WITH chosen AS (
    SELECT * FROM postings WHERE period BETWEEN 202401 AND 202608 AND source <> 'SUB'
),
headings AS (
    SELECT year, mcc, regexp_extract(line_code, '^1\.2\.[0-9]+') AS heading, sum(fees) AS fees FROM chosen GROUP BY ALL
),
volumes AS (
    SELECT year, mcc, sum(volume) AS volume FROM chosen WHERE line_code = '' GROUP BY ALL
)
SELECT h.year, h.mcc, heading AS line_code, fees, volume,
    CASE WHEN volume > 0 THEN 10000 * fees::DOUBLE / volume::DOUBLE END AS basis_points
FROM headings AS h JOIN volumes AS v ON h.year = v.year AND h.mcc IS NOT DISTINCT FROM v.mcc
WHERE fees <> 0
