SELECT raw_key, count(*) AS detail_rows
FROM detail
WHERE period = 202605 AND regexp_full_match(raw_key, 'VT-[1-6]|VD-[0-9]|V[FV]-[1-3]|VL-1|VP-0|PS-CP|MC-4')
    AND NOT EXISTS (FROM product_catalog AS c WHERE c.product || '-' || c.subproduct = raw_key)
GROUP BY raw_key
