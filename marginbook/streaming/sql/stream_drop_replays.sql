SELECT period, source, sum(copies)::BIGINT AS received_rows, count(*) AS landed_rows,
    received_rows - landed_rows AS dropped_rows,
    coalesce(sum(volume), 0)::DECIMAL(38, 6) AS volume,
    coalesce(sum(net_commission), 0)::DECIMAL(38, 6) AS net_commission
FROM (SELECT * EXCLUDE loaded_at, count(*) AS copies FROM merchant_profit GROUP BY ALL)
GROUP BY period, source
