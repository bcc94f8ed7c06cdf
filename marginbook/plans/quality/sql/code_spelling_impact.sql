WITH
respelled AS (
    SELECT row_id, period, upper(rtrim(COLUMNS('^(source|service|product|subproduct|tax_id)$'), ' ')) AS '\1'
    FROM numbered
),
retagged AS (
    SELECT row_id, period, source,
        product || '-' || subproduct AS raw_key,
        coalesce(product, '') IN ('', '0') AS blank,
        CASE
            WHEN tax_id = '90000000002' THEN 'VL'
            WHEN source <> 'SUB' AND (blank OR subproduct = 'BP') THEN 'BS'
            WHEN source = 'SUB' AND (blank OR subproduct = 'PR') THEN 'PK'
            ELSE trim(product, ' ')
        END || '-' || CASE
            WHEN tax_id = '90000000002' THEN '5'
            WHEN (subproduct = '' AND product <> '') OR subproduct = '20' THEN trim(product, ' ')
            WHEN source <> 'SUB' AND blank THEN 'BP'
            WHEN source = 'SUB' AND blank THEN 'BA'
            WHEN raw_key = 'VD-2' AND period >= 202401 THEN '8'
            ELSE trim(subproduct, ' ')
        END AS product_key,
        [
            'source:' || source, 'service:' || service, 'product:' || product, 'raw:' || raw_key, 'key:' || product_key,
            CASE WHEN source <> 'SUB' THEN 'non_sub' END,
            CASE WHEN source <> 'SUB' AND tax_id = '90000000001' THEN 'sponsor_own' END,
            CASE WHEN source <> 'SUB' AND tax_id <> '90000000001' THEN 'non_sponsor' END,
            CASE WHEN source = 'SUB' AND service IN ('LOANS', 'TOPUPS') THEN 'sub_other' END,
            CASE WHEN source = 'SUB' AND service NOT IN ('LOANS', 'TOPUPS') THEN 'sub_acquiring' END
        ] AS tags
    FROM respelled
),
moves AS (
    SELECT period, source, line_code, coefficient * value AS amount
    FROM (FROM detail_values UNION ALL SELECT row_id, '*', 1 FROM numbered)
    JOIN account_terms USING (measure)
    JOIN retagged USING (row_id)
    WHERE period BETWEEN first_period AND last_period
        AND (len(only_if) = 0 OR list_has_any(tags, only_if)) AND NOT list_has_any(tags, skip_if)
    UNION ALL SELECT period, source, line_code, -amount FROM postings
)
SELECT period, source, a.line_code, label, sum(amount)::DECIMAL(38, 6) AS difference
FROM (SELECT period, source, line_code, sum(amount) AS amount FROM moves GROUP BY ALL) AS m
JOIN account_lines AS a ON starts_with(m.line_code || '.', a.line_code || '.')
WHERE period BETWEEN 202309 AND 202608
GROUP BY ALL HAVING difference <> 0
