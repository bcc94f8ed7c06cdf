SELECT load_day, source, count(*) AS detail_rows,
    count(*) FILTER (period < year(month_before) * 100 + month(month_before)) AS backdated_rows,
    count(*) FILTER (merchant IS NULL) AS unreadable_rows, min(period) AS oldest_period, sum(volume) AS volume
FROM (
    SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day, load_day - INTERVAL 1 MONTH AS month_before
    FROM detail
)
WHERE load_day IS NOT NULL
GROUP BY ALL
