WITH tagged AS (
    SELECT side, period, source, value,
        CASE WHEN measure = 'rev_membership' THEN 'rev_menbership' ELSE measure END AS measure,
        ['service:ACQUIRING'] || CASE
            WHEN source = 'SUB' THEN ['source:SUB', 'sub_acquiring', 'key:PK-BA']
            WHEN source IS NOT NULL THEN ['source:' || source, 'non_sub', 'key:BS-BP']
            ELSE []
        END AS tags
    FROM terminal_entries
),
terminal_terms AS (
    SELECT line_code, measure, coefficient, first_period, last_period, only_if, skip_if,
        bool_or(len([tag FOR tag IN only_if || skip_if IF tag <> 'non_sub' AND tag NOT LIKE 'source:%']) > 0)
            OVER (PARTITION BY line_code) AS assumed
    FROM account_terms
    WHERE measure NOT LIKE 'rev_basket%'
        AND (measure IN (SELECT measure FROM terminal_measures) OR measure = 'rev_menbership')
    UNION ALL
    SELECT '2.1', measure, 1, -2147483648, 2147483647, [], [], true
    FROM terminal_measures WHERE measure LIKE 'rev_basket%'
)
SELECT period, source, line_code,
    coalesce(sum(coefficient * value) FILTER (side = 'LEFT'), 0)::DECIMAL(38, 6) AS left_amount,
    coalesce(sum(coefficient * value) FILTER (side = 'RIGHT'), 0)::DECIMAL(38, 6) AS right_amount,
    left_amount - right_amount AS difference,
    CASE WHEN regexp_matches(line_code, '^[123]\.1(\.|$)') THEN -difference ELSE difference END AS margin_effect,
    assumed
FROM tagged JOIN terminal_terms USING (measure)
WHERE regexp_matches(line_code, '^([123]\.[12]|4|5)(\.|$)') AND period BETWEEN first_period AND last_period
    AND (len(only_if) = 0 OR list_has_any(tags, only_if)) AND NOT list_has_any(tags, skip_if)
GROUP BY period, source, line_code, assumed
HAVING difference <> 0
