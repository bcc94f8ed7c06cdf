WITH RECURSIVE members AS (
    SELECT * FROM listed WHERE merchant IS NOT NULL
),
links AS (
    SELECT a.merchant AS a, b.merchant AS b FROM members AS a JOIN members AS b USING (tax_number)
    UNION
    SELECT a.merchant, b.merchant FROM members AS a JOIN members AS b USING (economic_group)
    WHERE economic_group NOT IN ('', '-')
),
reached(merchant, origin) AS (
    SELECT merchant, merchant FROM members
    UNION
    SELECT b, origin FROM reached JOIN links ON a = merchant WHERE origin < b
),
families AS (
    SELECT merchant, min(origin) AS family FROM reached GROUP BY merchant
)
SELECT * FROM families JOIN (
    SELECT family, count(DISTINCT merchant) AS family_merchants, count(DISTINCT tax_number) AS family_tax_ids
    FROM members JOIN families USING (merchant)
    GROUP BY family
) USING (family)
