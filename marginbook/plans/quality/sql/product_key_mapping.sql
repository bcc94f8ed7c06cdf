SELECT source, product, subproduct, product_key, count(*) AS detail_rows,
    min(period) AS first_period, max(period) AS last_period, sum(volume) AS volume
FROM detail GROUP BY ALL
