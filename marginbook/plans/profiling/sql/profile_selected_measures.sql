SELECT * FROM detail_profile
WHERE period = 202608 AND regexp_full_match(
    replace(measure, '_', ''),
    '(gross|net)(commission|split[1-6])|commission(billed|own|ownfirst)|issuershare(total|domestic|foreign)'
)
