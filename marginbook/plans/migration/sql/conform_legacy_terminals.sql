SELECT r.period::VARCHAR AS lake_period, r.source AS lake_source, r.merchant::VARCHAR AS lake_merchant_code,
    r.terminal AS lake_terminal,
    sum(value) FILTER (measure = 'volume') AS lake_volume,
    sum(value) FILTER (measure = 'interchange') AS lake_interchange,
    sum(value) FILTER (measure = 'rev_membership') AS lake_rev_membership,
    sum(value) FILTER (measure = 'commission_billed') AS lake_commission_billed,
    count(value)::INT + 1 AS filled_measures, coalesce(sum(value), 0) AS measure_total
FROM terminal_rows AS r LEFT JOIN terminal_entries USING (side, row_id)
WHERE side = 'LEFT'
GROUP BY row_id, 1, 2, 3, 4
