-- The terms in which the other statements are written.
WITH
listed AS (
    SELECT *,
        TRY_CAST(regexp_extract(merchant_code, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS merchant,
        TRY_CAST(regexp_extract(tax_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS tax_number
    FROM merchant_segments
),
by_code AS (
    SELECT merchant, max(segment) AS code_segment, max(economic_group) AS code_group
    FROM listed WHERE source_flag = 'N' GROUP BY merchant
),
by_tax AS (
    SELECT tax_number, max(segment) AS tax_segment, max(economic_group) AS tax_group
    FROM listed WHERE source_flag = 'N' GROUP BY tax_number
),
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM merchant_profit
),
keyed AS (
    SELECT row_id, period, source, merchant_code, tax_id, product, subproduct, service, mcc, loaded_at,
        volume AS stored_volume,
        coalesce(COLUMNS('^(volume|txns|gross_commission|net_commission)$'), 0)::DECIMAL(38, 6) AS '\1',
        period // 100 AS year,
        CASE WHEN period % 100 BETWEEN 1 AND 12 THEN period // 100 * 12 + period % 100 END AS month,
        TRY_CAST(regexp_extract(merchant_code, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS merchant,
        TRY_CAST(regexp_extract(sponsored_code, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS sponsored_merchant,
        TRY_CAST(regexp_extract(tax_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS tax_number,
        coalesce(source = 'CORE' AND tax_id = '90000000001', false) AS sponsored,
        CASE WHEN sponsored THEN sponsored_merchant ELSE merchant END AS reporting_merchant,
        product || '-' || subproduct AS raw_key,
        coalesce(product, '') IN ('', '0') AS blank,
        CASE
            WHEN tax_id = '90000000002' THEN 'VL'
            WHEN source <> 'SUB' AND (blank OR subproduct = 'BP') THEN 'BS'
            WHEN source = 'SUB' AND (blank OR subproduct = 'PR') THEN 'PK'
            ELSE trim(product, ' ')
        END AS product_family,
        CASE
            WHEN tax_id = '90000000002' THEN '5'
            WHEN (subproduct = '' AND product <> '') OR subproduct = '20' THEN trim(product, ' ')
            WHEN source <> 'SUB' AND blank THEN 'BP'
            WHEN source = 'SUB' AND blank THEN 'BA'
            WHEN raw_key = 'VD-2' AND period >= 202401 THEN '8'
            ELSE trim(subproduct, ' ')
        END AS product_variant
    FROM numbered
),
-- One row per detail row, with its keys, classification, tags and headline measures.
detail AS (
    SELECT *,
        product_family || '-' || product_variant AS product_key,
        CASE WHEN source = 'SUB' THEN '10.SUB' ELSE coalesce(code_segment, tax_segment) END AS segment,
        coalesce(code_group, tax_group, '-') AS economic_group,
        [
            'source:' || source, 'service:' || service, 'product:' || product, 'raw:' || raw_key, 'key:' || product_key,
            CASE WHEN source <> 'SUB' THEN 'non_sub' END,
            CASE WHEN source <> 'SUB' AND tax_id = '90000000001' THEN 'sponsor_own' END,
            CASE WHEN source <> 'SUB' AND tax_id <> '90000000001' THEN 'non_sponsor' END,
            CASE WHEN source = 'SUB' AND service IN ('LOANS', 'TOPUPS') THEN 'sub_other' END,
            CASE WHEN source = 'SUB' AND service NOT IN ('LOANS', 'TOPUPS') THEN 'sub_acquiring' END
        ] AS tags
    FROM keyed LEFT JOIN by_code USING (merchant) LEFT JOIN by_tax USING (tax_number)
),
-- The non-null measure values. A double stands for six decimals, or for null if it does not fit.
detail_values AS (
    UNPIVOT (
        SELECT row_id,
            CASE WHEN typeof(COLUMNS(* EXCLUDE row_id)) = 'DOUBLE'
                THEN TRY_CAST(COLUMNS(* EXCLUDE row_id) AS DECIMAL(20, 6))
                ELSE TRY_CAST(COLUMNS(* EXCLUDE row_id) AS DECIMAL(38, 6))
            END
        FROM (
            SELECT * EXCLUDE (
                period, source, merchant_code, sponsored_code, tax_id, product, subproduct, service,
                mcc, document_number, document_type, loaded_at
            ) FROM numbered
        )
    ) ON COLUMNS(* EXCLUDE row_id) INTO NAME measure VALUE value
),
entries AS (
    SELECT * FROM detail JOIN detail_values USING (row_id)
),
detail_columns AS (
    SELECT * FROM (
        SELECT column_name AS measure, row_number() OVER ()::INT AS ordinal,
            replace(lower(column_type), 'integer', 'int') AS data_type
        FROM (DESCRIBE merchant_profit)
    )
    WHERE regexp_matches(data_type, 'decimal|double|int')
        AND measure NOT IN ('period', 'mcc', 'document_number', 'document_type')
),
-- The long profile of the detail without the subsidiary.
detail_profile AS (
    SELECT period, merchant, measure, sum(value)::DECIMAL(38, 8) AS amount
    FROM entries WHERE source IS DISTINCT FROM 'SUB'
    GROUP BY ALL HAVING amount <> 0
),
-- Every pair of a value and a term whose tags admit its row, whatever the period.
undated_postings AS (
    SELECT row_id, term_id, line_code, treatment, first_period, last_period, measure, coefficient * value AS amount
    FROM (FROM detail_values UNION ALL SELECT row_id, '*', 1 FROM numbered)
    JOIN account_terms USING (measure)
    JOIN detail USING (row_id)
    WHERE (len(only_if) = 0 OR list_has_any(tags, only_if)) AND NOT list_has_any(tags, skip_if)
),
postings AS (
    SELECT *,
        CASE WHEN regexp_matches(line_code, '^[123]\.1(\.|$)') THEN amount ELSE 0 END AS revenue,
        CASE WHEN regexp_matches(line_code, '^[123]\.2(\.|$)') THEN amount ELSE 0 END AS operating_cost,
        CASE WHEN regexp_matches(line_code, '^4(\.|$)') THEN amount ELSE 0 END AS operating_expenses,
        CASE WHEN regexp_matches(line_code, '^5(\.|$)') THEN amount ELSE 0 END AS allocated_expenses,
        CASE WHEN regexp_matches(line_code, '^3\.2\.[589](\.|$)') THEN amount ELSE 0 END AS affiliation_cost,
        CASE WHEN regexp_matches(line_code, '^1\.2\.([4-9]|1[0-9]|2[0-2])(\.|$)') THEN amount ELSE 0 END AS fees,
        revenue - operating_cost AS gross_margin,
        gross_margin - operating_expenses AS contribution_margin,
        contribution_margin - allocated_expenses AS direct_margin
    FROM (
        SELECT * FROM detail JOIN undated_postings USING (row_id) WHERE period BETWEEN first_period AND last_period
        -- A posting of 0 for each row keeps the groups in which nothing is booked.
        UNION ALL BY NAME SELECT *, '' AS line_code, 'plain' AS treatment, 0 AS amount FROM detail
    )
),
-- The amount of every line of the chart per period, source and segment.
statement AS (
    SELECT period, source, segment, a.line_code, a.kind, sum(amount) AS amount
    FROM (SELECT period, source, segment, line_code, sum(amount) AS amount FROM postings GROUP BY ALL) AS p
    JOIN account_lines AS a ON p.line_code = '' OR starts_with(p.line_code || '.', a.line_code || '.')
    GROUP BY ALL
),
calendar AS (
    SELECT year * 100 + number AS period, year * 12 + number AS month
    FROM (SELECT unnest(range(2023, 2027))::INT AS year), (SELECT unnest(range(1, 13))::INT AS number)
    WHERE period BETWEEN 202309 AND 202608
),
legacy_numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM terminal_legacy
),
migrated_numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM terminal_migrated
),
-- One row per row of either terminal table.
terminal_rows AS (
    SELECT *, TRY_CAST(regexp_extract(merchant_code, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS merchant
    FROM (
        SELECT 'LEFT' AS side, row_id, period, source, merchant_code, terminal FROM legacy_numbered
        UNION ALL
        SELECT 'RIGHT', row_id, TRY_CAST(regexp_extract(lake_period, '^[0-9]{6}$') AS INT),
            lake_source, lake_merchant_code, lake_terminal
        FROM migrated_numbered
    )
),
terminal_measures AS (
    SELECT measure, 'lake_' || measure AS right_column,
        CASE
            WHEN measure = 'interchange' THEN 't_interch'
            WHEN measure = 'rev_membership' THEN 'revmenbership'
            WHEN regexp_matches(measure, '^(rev|cost)_') THEN replace(measure, '_', '')
            ELSE measure
        END AS left_column,
        measure NOT IN ('cost_mailing', 'cost_transfers') AS paired
    FROM (
        SELECT column_name[6:] AS measure FROM (DESCRIBE terminal_migrated) WHERE column_type LIKE 'DECIMAL%'
        UNION ALL SELECT 'cost_mailing'
    )
),
terminal_entries AS (
    SELECT * FROM terminal_rows JOIN (
        SELECT 'LEFT' AS side, row_id, measure, paired, value
        FROM (
            UNPIVOT (
                SELECT row_id,
                    CASE WHEN typeof(COLUMNS(* EXCLUDE row_id)) = 'DOUBLE'
                        THEN TRY_CAST(COLUMNS(* EXCLUDE row_id) AS DECIMAL(20, 6))
                        ELSE TRY_CAST(COLUMNS(* EXCLUDE row_id) AS DECIMAL(38, 6))
                    END
                FROM (SELECT * EXCLUDE (period, source, merchant_code, terminal) FROM legacy_numbered)
            ) ON COLUMNS(* EXCLUDE row_id) INTO NAME left_column VALUE value
        ) JOIN terminal_measures USING (left_column)
        UNION ALL
        SELECT 'RIGHT', row_id, measure, paired, value
        FROM (
            UNPIVOT (
                SELECT * EXCLUDE (lake_period, lake_source, lake_merchant_code, lake_terminal) FROM migrated_numbered
            )
            ON COLUMNS(* EXCLUDE row_id) INTO NAME right_column VALUE value
        ) JOIN terminal_measures USING (right_column)
    ) USING (side, row_id)
),
-- Each side's sum of every measure per period, source and merchant, zeros included.
merchant_sums AS (
    SELECT k.*, m.measure, m.paired, coalesce(s.value, 0)::DECIMAL(38, 6) AS value
    FROM (SELECT DISTINCT side, period, source, merchant FROM terminal_rows WHERE period IS NOT NULL) AS k
    JOIN terminal_measures AS m ON true
    LEFT JOIN (
        SELECT side, period, source, merchant, measure, sum(value) AS value FROM terminal_entries GROUP BY ALL
    ) AS s
        ON s.side = k.side AND s.period = k.period AND s.measure = m.measure
        AND s.source IS NOT DISTINCT FROM k.source AND s.merchant IS NOT DISTINCT FROM k.merchant
),
merchant_pairs AS (
    SELECT period, source, merchant, measure, paired, l.value AS left_value, r.value AS right_value,
        coalesce(l.value, 0) - coalesce(r.value, 0) AS difference,
        CASE WHEN l.side IS NULL THEN 'RIGHT_ONLY' WHEN r.side IS NULL THEN 'LEFT_ONLY' ELSE 'DIFFERENT' END AS status
    FROM (FROM merchant_sums WHERE side = 'LEFT') AS l
    FULL JOIN (FROM merchant_sums WHERE side = 'RIGHT') AS r USING (period, source, merchant, measure, paired)
),
breaks AS (
    SELECT * FROM merchant_pairs WHERE abs(difference) > 0.01
),
-- Each side's paired measures per terminal; a row without values shows as the measure ''.
terminal_sums AS (
    SELECT period, source, merchant, terminal, measure,
        coalesce(sum(value) FILTER (side = 'LEFT'), 0) AS left_value,
        coalesce(sum(value) FILTER (side = 'RIGHT'), 0) AS right_value,
        bool_or(side = 'LEFT') AS in_left, bool_or(side = 'RIGHT') AS in_right
    FROM (FROM terminal_entries WHERE paired UNION ALL BY NAME SELECT *, '' AS measure FROM terminal_rows)
    WHERE period IS NOT NULL
    GROUP BY ALL
)
