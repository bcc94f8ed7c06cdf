WITH owners AS (
    SELECT period, terminal,
        coalesce(list(DISTINCT merchant ORDER BY merchant) FILTER (side = 'LEFT'), []) AS lefts,
        coalesce(list(DISTINCT merchant ORDER BY merchant) FILTER (side = 'RIGHT'), []) AS rights
    FROM terminal_rows WHERE period IS NOT NULL AND terminal IS NOT NULL AND merchant IS NOT NULL
    GROUP BY ALL
)
SELECT period, terminal,
    CASE WHEN len(rights) = 0 THEN 'LEFT_ONLY' WHEN len(lefts) = 0 THEN 'RIGHT_ONLY' ELSE 'MOVED' END AS status,
    len(lefts) AS left_merchants, len(rights) AS right_merchants,
    list_min([m FOR m IN lefts IF m NOT IN rights]) AS lost_merchant,
    list_min([m FOR m IN rights IF m NOT IN lefts]) AS gained_merchant
FROM owners WHERE lefts <> rights
