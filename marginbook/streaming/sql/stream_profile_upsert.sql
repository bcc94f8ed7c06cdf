SELECT * FROM detail_profile
WHERE period BETWEEN 202601 AND 202608 AND regexp_matches(measure, '^(gross|net|commission|issuer_share)_')
