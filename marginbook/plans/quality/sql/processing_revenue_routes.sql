SELECT year, product_key, coalesce(booked_to, 'UNROUTED') AS line_code, count(*) AS bookings,
    sum(coalesce(amount, value)) AS amount
FROM entries LEFT JOIN (SELECT row_id, measure, line_code AS booked_to, amount FROM postings) USING (row_id, measure)
WHERE period BETWEEN 202309 AND 202608 AND regexp_full_match(measure, 'rev_basket_[1-5]') AND value <> 0
GROUP BY ALL
