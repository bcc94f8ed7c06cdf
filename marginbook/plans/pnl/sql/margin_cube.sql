SELECT grouping(year, source, segment, product_key)::INT AS rolled_up, year, source, segment, product_key,
    count(DISTINCT merchant) AS merchants, sum(COLUMNS('^(revenue|.*_margin)$'))
FROM postings WHERE period BETWEEN 202309 AND 202608
GROUP BY CUBE (year, source, segment, product_key)
HAVING count(*) > 0
