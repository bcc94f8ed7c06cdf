WITH counted AS (
    SELECT row_id, measure, count(*) AS uses FROM postings WHERE regexp_matches(line_code, '^[0-9]') GROUP BY ALL
)
SELECT period, source, measure,
    sum(CASE WHEN uses IS NULL THEN value ELSE 0 END) AS unbooked,
    sum(CASE WHEN uses = 1 THEN value ELSE 0 END) AS booked_once,
    sum(CASE WHEN uses > 1 THEN value ELSE 0 END) AS booked_again
FROM entries LEFT JOIN counted USING (row_id, measure)
WHERE period BETWEEN 202309 AND 202608
    AND measure IN (SELECT measure FROM account_terms WHERE regexp_matches(line_code, '^[0-9]'))
GROUP BY ALL HAVING unbooked <> 0 OR booked_again <> 0
