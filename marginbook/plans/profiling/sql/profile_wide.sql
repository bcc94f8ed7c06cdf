SELECT period, merchant,
    sum(TRY_CAST(COLUMNS('^((gross|net|commission|issuer_share)_.*)') AS DECIMAL(20, 6)))::DECIMAL(38, 8) AS '\1'
FROM numbered JOIN (SELECT row_id, merchant FROM detail) USING (row_id)
WHERE period = 202608 AND source IS DISTINCT FROM 'SUB'
GROUP BY ALL
