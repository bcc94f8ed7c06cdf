WITH alerts AS (
    SELECT merchant, period, month, sum(volume) FILTER (line_code = '') AS traded,
        sum(CASE WHEN regexp_matches(line_code, '^4\.9\.1(\.|$)') THEN amount ELSE 0 END) AS chargebacks
    FROM postings WHERE period IN (SELECT period FROM calendar) AND merchant IS NOT NULL
    GROUP BY ALL HAVING traded > 0 AND chargebacks * 100 > traded
),
starts AS (
    SELECT * FROM alerts AS a
    WHERE NOT EXISTS (FROM alerts AS earlier WHERE earlier.merchant = a.merchant AND earlier.month = a.month - 1)
)
SELECT a.merchant, a.period, a.traded AS volume, a.chargebacks, a.month - s.month + 1 AS months_running
FROM alerts AS a ASOF JOIN starts AS s ON a.merchant = s.merchant AND a.month >= s.month
