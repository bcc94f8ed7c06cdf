WITH spans AS (
    SELECT merchant, code_segment AS segment, min(month) AS first, max(month) AS last, 2026 * 12 + 8 AS now
    FROM (
        SELECT merchant, code_segment, month FROM entries
        WHERE measure = 'status' AND merchant IS NOT NULL AND period IN (SELECT period FROM calendar)
        GROUP BY ALL HAVING sum(value) > 0
    )
    GROUP BY merchant, code_segment
),
lives AS (
    SELECT *, least(first, year(joined_on) * 12 + month(joined_on)) AS since
    FROM spans LEFT JOIN (SELECT merchant, min(joined_on) AS joined_on FROM listed GROUP BY merchant) USING (merchant)
),
attrition AS (
    SELECT segment, least((month - since) // 12, 3) AS tenure, avg((month = last)::INT) AS share
    FROM lives JOIN calendar ON month BETWEEN first AND last AND month < now
    GROUP BY ALL
),
margins AS (
    SELECT merchant,
        sum(contribution_margin)::DOUBLE / (any_value(now) - any_value(greatest(first, now - 11)) + 1) AS monthly_margin
    FROM lives JOIN postings USING (merchant)
    WHERE last = now AND month BETWEEN greatest(first, now - 11) AND now AND treatment <> 'affiliation'
    GROUP BY merchant
),
chances AS (
    SELECT merchant, l.segment, ahead,
        product(1 - coalesce(share, 0)) OVER (PARTITION BY merchant ORDER BY ahead) AS chance
    FROM (SELECT *, unnest(range(1, 61)) AS ahead FROM lives WHERE last = now) AS l
    LEFT JOIN attrition AS a
        ON a.segment IS NOT DISTINCT FROM l.segment AND tenure = least((now + ahead - 1 - since) // 12, 3)
)
SELECT merchant, segment, monthly_margin, sum(chance) AS expected_months,
    sum(chance * monthly_margin / 1.01::DOUBLE ^ ahead) AS lifetime_value
FROM chances JOIN margins USING (merchant)
GROUP BY ALL
