SELECT period, measure, sum(amount) AS amount
FROM detail_profile
WHERE period = 202608 AND regexp_matches(measure, '^(gross|net|commission|issuer_share)_')
GROUP BY ALL HAVING sum(amount) <> 0
