SELECT period, source, merchant_code, merchant, reporting_merchant, tax_number, product_key, segment, economic_group,
    stored_volume::DECIMAL(38, 6) AS volume
FROM detail WHERE period BETWEEN 202309 AND 202608
