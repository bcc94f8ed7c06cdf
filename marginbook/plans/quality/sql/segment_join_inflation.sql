WITH listings AS (
    SELECT merchant, count(*) AS listed_as FROM (SELECT DISTINCT * FROM listed WHERE source_flag = 'N')
    GROUP BY merchant
)
SELECT source, coalesce(listed_as, 1) AS copies, count(*) AS detail_rows,
    sum(volume) AS volume, sum(net_commission) AS net_commission,
    sum(volume * (coalesce(listed_as, 1) - 1)) AS excess_volume,
    sum(net_commission * (coalesce(listed_as, 1) - 1)) AS excess_net_commission
FROM detail LEFT JOIN listings USING (merchant)
WHERE period = 202608
GROUP BY ALL
