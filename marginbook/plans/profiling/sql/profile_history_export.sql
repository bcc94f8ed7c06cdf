SELECT file_format, period, count(*) AS profile_rows, count(*) FILTER (merchant IS NULL) AS null_merchant_rows,
    count(DISTINCT merchant) AS merchants, count(DISTINCT measure) AS measures, sum(abs(amount)) AS absolute_total
FROM detail_profile, (SELECT unnest(['parquet', 'csv']) AS file_format)
WHERE period IS NOT NULL
GROUP BY ALL
