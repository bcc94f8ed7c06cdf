SELECT lookup, lookup_key, max(segment) AS segment, max(economic_group) AS economic_group, count(*) AS dimension_rows,
    count(DISTINCT segment) > 1 OR count(DISTINCT economic_group) > 1 AS conflicting
FROM (
    SELECT *, 'merchant_code' AS lookup, merchant AS lookup_key FROM listed
    UNION ALL SELECT *, 'tax_id', tax_number FROM listed
)
WHERE source_flag = 'N' AND lookup_key IS NOT NULL
GROUP BY ALL
