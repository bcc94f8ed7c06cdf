WITH own AS (
    SELECT period, source, line_code,
        sum(CASE WHEN period BETWEEN first_period AND last_period THEN amount ELSE 0 END) AS then_amount,
        sum(CASE WHEN 202608 BETWEEN first_period AND last_period THEN amount ELSE 0 END) AS now_amount
    FROM detail JOIN undated_postings USING (row_id)
    WHERE period BETWEEN 202309 AND 202608
    GROUP BY ALL
)
SELECT period, source, fed.line_code, sum(then_amount) AS reported, sum(now_amount) AS restated,
    restated - reported AS difference
FROM own JOIN (SELECT DISTINCT line_code FROM account_terms) AS fed
    ON starts_with(own.line_code || '.', fed.line_code || '.')
GROUP BY 1, 2, 3 HAVING difference <> 0
