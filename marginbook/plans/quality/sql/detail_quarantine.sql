SELECT period,
    CASE
        WHEN month IS NULL OR period NOT BETWEEN 200001 AND 209912 THEN 'BAD_PERIOD'
        WHEN source IS NULL OR source NOT IN ('CORE', 'SUB', 'PROC') THEN 'BAD_SOURCE'
        WHEN merchant IS NULL THEN 'BAD_MERCHANT'
        WHEN tax_number IS NULL THEN 'BAD_TAX_ID'
        WHEN sponsored AND sponsored_merchant IS NULL THEN 'BAD_SPONSORED_CODE'
        WHEN product_key IS NULL THEN 'BAD_PRODUCT'
        ELSE 'OK'
    END AS outcome,
    count(*) AS detail_rows, sum(volume) AS volume, sum(net_commission) AS net_commission
FROM detail GROUP BY ALL
