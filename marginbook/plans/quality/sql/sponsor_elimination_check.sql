WITH sponsor AS (
    SELECT period, sponsored_merchant AS behind, sum(volume) AS sponsor_volume
    FROM detail WHERE list_contains(tags, 'sponsor_own') GROUP BY ALL
),
subsidiary AS (
    SELECT period, merchant, sum(volume) AS sub_volume
    FROM detail WHERE list_contains(tags, 'sub_acquiring') GROUP BY ALL
)
SELECT coalesce(a.period, b.period) AS period, coalesce(behind, merchant) AS merchant, sponsor_volume, sub_volume,
    coalesce(sponsor_volume, 0) - coalesce(sub_volume, 0) AS difference,
    CASE
        WHEN a.period = b.period THEN 'DIFFERENT' WHEN a.period IS NULL THEN 'SUB_ONLY' ELSE 'SPONSOR_ONLY'
    END AS status
FROM sponsor AS a FULL JOIN subsidiary AS b ON a.period = b.period AND behind IS NOT DISTINCT FROM merchant
WHERE coalesce(a.period, b.period) BETWEEN 202309 AND 202608 AND abs(difference) > 0.01
