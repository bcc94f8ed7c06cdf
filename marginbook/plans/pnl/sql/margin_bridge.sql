SELECT *, row_number() OVER (PARTITION BY segment ORDER BY abs(effect) DESC, line_code)::INT AS effect_rank
FROM (
    SELECT segment, line_code,
        sum(CASE WHEN period = 202607 THEN amount ELSE 0 END) AS previous_amount,
        sum(CASE WHEN period = 202608 THEN amount ELSE 0 END) AS current_amount,
        (current_amount - previous_amount) * if(regexp_matches(line_code, '^[123]\.1\.'), 1, -1) AS effect
    FROM statement WHERE kind = 'leaf'
    GROUP BY 1, 2 HAVING effect <> 0
)
