WITH
proposals(proposal, has_sponsor, has_fixed, has_generic, has_renumbering) AS (
    VALUES
        ('without sponsor 90000000001', false, true, true, true),
        ('without fixed product 90000000002=VL-5', true, false, true, true),
        ('without generic subproduct 20', true, true, false, true),
        ('without renumbering VD-2@202401=8', true, true, true, false)
),
retagged AS (
    SELECT proposal, row_id, period, source,
        CASE
            WHEN has_fixed AND tax_id = '90000000002' THEN 'VL'
            WHEN source <> 'SUB' AND (blank OR subproduct = 'BP') THEN 'BS'
            WHEN source = 'SUB' AND (blank OR subproduct = 'PR') THEN 'PK'
            ELSE trim(product, ' ')
        END || '-' || CASE
            WHEN has_fixed AND tax_id = '90000000002' THEN '5'
            WHEN (subproduct = '' AND product <> '') OR (has_generic AND subproduct = '20') THEN trim(product, ' ')
            WHEN source <> 'SUB' AND blank THEN 'BP'
            WHEN source = 'SUB' AND blank THEN 'BA'
            WHEN has_renumbering AND raw_key = 'VD-2' AND period >= 202401 THEN '8'
            ELSE trim(subproduct, ' ')
        END AS product_key,
        CASE WHEN tax_id IS NOT NULL THEN has_sponsor AND tax_id = '90000000001' END AS of_sponsor,
        [
            'source:' || source, 'service:' || service, 'product:' || product, 'raw:' || raw_key, 'key:' || product_key,
            CASE WHEN source <> 'SUB' THEN 'non_sub' END,
            CASE WHEN source <> 'SUB' AND of_sponsor THEN 'sponsor_own' END,
            CASE WHEN source <> 'SUB' AND NOT of_sponsor THEN 'non_sponsor' END,
            CASE WHEN source = 'SUB' AND service IN ('LOANS', 'TOPUPS') THEN 'sub_other' END,
            CASE WHEN source = 'SUB' AND service NOT IN ('LOANS', 'TOPUPS') THEN 'sub_acquiring' END
        ] AS tags
    FROM keyed, proposals
),
moves AS (
    SELECT proposal, period, source, line_code, sum(coefficient * value) AS amount
    FROM (FROM detail_values UNION ALL SELECT row_id, '*', 1 FROM numbered)
    JOIN account_terms USING (measure)
    JOIN retagged USING (row_id)
    WHERE period BETWEEN first_period AND last_period
        AND (len(only_if) = 0 OR list_has_any(tags, only_if)) AND NOT list_has_any(tags, skip_if)
    GROUP BY ALL
    UNION ALL
    SELECT proposal, period, source, line_code, -amount
    FROM (SELECT period, source, line_code, sum(amount) AS amount FROM postings GROUP BY ALL), proposals
)
SELECT proposal, period, source, a.line_code, label, sum(amount)::DECIMAL(38, 6) AS difference
FROM (SELECT proposal, period, source, line_code, sum(amount) AS amount FROM moves GROUP BY ALL) AS m
JOIN account_lines AS a ON starts_with(m.line_code || '.', a.line_code || '.')
WHERE period BETWEEN 202309 AND 202608 AND amount <> 0
GROUP BY ALL HAVING difference <> 0
