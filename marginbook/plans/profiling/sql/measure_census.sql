SELECT measure, ordinal, data_type, count(value) AS filled_rows, count(*) FILTER (value <> 0) AS nonzero_rows,
    sum(value)::DECIMAL(38, 8) AS total, min(value)::DECIMAL(38, 8) AS smallest, max(value)::DECIMAL(38, 8) AS largest,
    min(period) FILTER (value <> 0) AS first_period, max(period) FILTER (value <> 0) AS last_period
FROM detail_columns LEFT JOIN entries USING (measure)
GROUP BY ALL
