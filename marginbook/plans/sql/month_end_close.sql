WITH closed AS (
    SELECT * FROM postings WHERE period = 202608
),
outputs(job, control) AS (
    SELECT 'segment_pnl', sum(direct_margin) FROM closed GROUP BY source, segment
    UNION ALL
    SELECT 'scheme_fee_summary', sum(fees + amount * regexp_matches(line_code, '^2\.2\.[123](\.|$)')::INT)
    FROM closed WHERE source IS DISTINCT FROM 'SUB' GROUP BY source, segment
    UNION ALL
    SELECT 'profile_all_measures', amount::DECIMAL(38, 6) FROM detail_profile WHERE period = 202608
    UNION ALL
    SELECT 'reconcile_merchants', abs(difference) FROM breaks WHERE period = 202608
    UNION ALL
    SELECT 'orphan_products', count(*) FROM detail
    WHERE period = 202608 AND regexp_full_match(raw_key, 'VT-[1-6]|VD-[0-9]|V[FV]-[1-3]|VL-1|VP-0|PS-CP|MC-4')
        AND NOT EXISTS (FROM product_catalog AS c WHERE c.product || '-' || c.subproduct = raw_key)
    GROUP BY raw_key
),
jobs(job) AS (
    VALUES ('segment_pnl'), ('scheme_fee_summary'), ('profile_all_measures'),
        ('reconcile_merchants'), ('orphan_products')
)
SELECT job, 202608 AS period, count(control) AS output_rows, coalesce(sum(control), 0) AS control_total
FROM jobs LEFT JOIN outputs USING (job)
GROUP BY job
