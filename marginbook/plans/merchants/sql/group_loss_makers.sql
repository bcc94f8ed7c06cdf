SELECT *, count(*) OVER whole AS group_members, sum(direct_margin) OVER whole AS group_margin,
    sum(direct_margin) OVER whole > 0 AS carried,
    direct_margin::DOUBLE / (sum(least(direct_margin, 0)) OVER whole)::DOUBLE AS loss_share
FROM (
    SELECT economic_group, merchant, sum(direct_margin) AS direct_margin
    FROM postings WHERE period = 202608 AND merchant IS NOT NULL AND economic_group <> '-'
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY economic_group)
QUALIFY direct_margin < 0
