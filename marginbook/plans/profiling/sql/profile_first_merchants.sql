WITH chosen AS (
    SELECT DISTINCT merchant FROM detail WHERE period = 202608 AND source IS DISTINCT FROM 'SUB'
    ORDER BY merchant NULLS FIRST LIMIT 500
)
SELECT p.* FROM detail_profile AS p JOIN chosen ON p.merchant IS NOT DISTINCT FROM chosen.merchant
WHERE period = 202608
